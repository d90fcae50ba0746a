-- Rows per registered batch and year.
SELECT batch_id, year, count(*) AS count FROM song_table WHERE batch_id IN (SELECT batch_id FROM table_partitions) AND year IS NOT NULL GROUP BY batch_id, year
