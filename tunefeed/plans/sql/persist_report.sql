-- The stored per-year report before 2000.
SELECT year, count(*) AS count FROM song_table WHERE batch_id IN (SELECT batch_id FROM table_partitions) AND year < 2000 GROUP BY year
