-- Written batch ids missing from the catalog, with the location to register.
SELECT DISTINCT batch_id, 's3a://songs-warehouse/song_table/' ||
       CASE WHEN starts_with(batch_id, 'batch_id=') THEN batch_id ELSE 'batch_id=' || batch_id END AS location
FROM song_table WHERE batch_id NOT IN (SELECT batch_id FROM table_partitions)
