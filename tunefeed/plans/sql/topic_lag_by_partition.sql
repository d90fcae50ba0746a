-- Per partition, the messages the most recently committing stream has not processed.
WITH s AS (SELECT stream_id FROM offset_commits ORDER BY committed_at DESC, stream_id DESC LIMIT 1),
c AS (SELECT kafka_partition, max(end_offset) AS committed FROM offset_commits
      WHERE stream_id = (SELECT stream_id FROM s) GROUP BY kafka_partition),
e AS (SELECT kafka_partition, min(msg_offset) AS log_start, max(msg_offset) + 1 AS log_end
      FROM topic_messages GROUP BY kafka_partition)
SELECT e.kafka_partition, log_start, log_end, committed, log_end - coalesce(committed, log_start) AS lag
FROM e LEFT JOIN c USING (kafka_partition)
