-- Per partition load: messages, bytes, null values, share and time span.
SELECT kafka_partition, count(*) AS messages, coalesce(sum(coalesce(octet_length(value), 0)), 0) AS payload_bytes,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) / sum(count(*)) OVER () AS share,
       min(msg_timestamp) AS first_ts, max(msg_timestamp) AS last_ts
FROM topic_messages GROUP BY kafka_partition
