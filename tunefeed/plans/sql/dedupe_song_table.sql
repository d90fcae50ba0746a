-- One row per distinct registered song.
SELECT t.artist, t.title, t.year, count(*) AS copies, count(DISTINCT t.batch_id) AS batches,
       arg_min(t.batch_id, (p.added_at, t.batch_id)) AS first_batch_id
FROM song_table t JOIN table_partitions p USING (batch_id)
GROUP BY t.artist, t.title, t.year
