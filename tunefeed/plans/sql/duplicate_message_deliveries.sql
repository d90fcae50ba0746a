-- Groups of messages with equal partition, key and value, delivered more than once.
SELECT kafka_partition, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, count(*) AS copies
FROM topic_messages GROUP BY kafka_partition, msg_key, value HAVING count(*) >= 2
