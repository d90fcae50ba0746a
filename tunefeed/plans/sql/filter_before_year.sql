-- Rows of registered partitions with a year below 2000.
SELECT batch_id, artist, title, year FROM song_table WHERE batch_id IN (SELECT batch_id FROM table_partitions) AND year < 2000
