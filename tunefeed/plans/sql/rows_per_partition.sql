-- Rows and rows without a year per catalog partition.
SELECT p.batch_id, p.added_at, count(t.batch_id) AS rows, count(t.batch_id) FILTER (WHERE t.year IS NULL) AS null_years
FROM table_partitions p LEFT JOIN song_table t USING (batch_id) GROUP BY p.batch_id, p.added_at
