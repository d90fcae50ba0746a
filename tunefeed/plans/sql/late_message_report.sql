-- Messages stamped earlier than an earlier offset of their partition.
SELECT kafka_partition, msg_offset, msg_timestamp, epoch_us(prior_max) - epoch_us(msg_timestamp) AS lateness_us
FROM (SELECT *, max(msg_timestamp) OVER (PARTITION BY kafka_partition ORDER BY msg_offset
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
      FROM topic_messages)
WHERE msg_timestamp < prior_max
