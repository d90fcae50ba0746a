-- Rows of registered partitions per year.
SELECT year, count(*) AS count FROM song_table WHERE batch_id IN (SELECT batch_id FROM table_partitions) GROUP BY year
