-- The first delivery of every message.
SELECT kafka_partition, min(msg_offset) AS msg_offset, arg_min(msg_timestamp, msg_offset) AS msg_timestamp
FROM topic_messages GROUP BY kafka_partition, msg_key, value
