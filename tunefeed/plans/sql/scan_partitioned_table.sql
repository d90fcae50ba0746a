-- Rows of registered partitions.
SELECT batch_id, artist, title, year FROM song_table WHERE batch_id IN (SELECT batch_id FROM table_partitions)
