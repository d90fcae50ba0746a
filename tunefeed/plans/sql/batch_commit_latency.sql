-- Per committed consumer batch: messages covered, oldest broker time, commit time, delay.
WITH r AS (
  SELECT stream_id, batch_no, kafka_partition, start_offset, end_offset, max(committed_at) AS committed_at
  FROM offset_commits GROUP BY ALL),
b AS (SELECT stream_id, batch_no, max(committed_at) AS committed_at FROM r GROUP BY ALL),
m AS (
  SELECT r.stream_id, r.batch_no, count(*) AS messages, min(t.msg_timestamp) AS oldest_ts
  FROM r JOIN topic_messages t
    ON t.kafka_partition = r.kafka_partition AND t.msg_offset >= r.start_offset AND t.msg_offset < r.end_offset
  GROUP BY ALL)
SELECT b.stream_id, b.batch_no, coalesce(m.messages, 0) AS messages, m.oldest_ts, b.committed_at,
       (epoch_us(b.committed_at) - epoch_us(m.oldest_ts)) / 1000000 AS latency_s
FROM b LEFT JOIN m USING (stream_id, batch_no)
