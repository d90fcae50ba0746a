-- Every message of the song topic, raw.
SELECT kafka_partition, msg_offset, msg_timestamp, value FROM topic_messages WHERE topic = 'song-blocks'
