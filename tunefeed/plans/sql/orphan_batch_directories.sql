-- Written batch ids the catalog never registered.
SELECT batch_id, count(*) AS rows FROM song_table
WHERE batch_id NOT IN (SELECT batch_id FROM table_partitions) GROUP BY batch_id
