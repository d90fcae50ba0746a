-- The catalog after every written batch directory is registered.
SELECT batch_id, location, false AS newly_added FROM table_partitions
UNION ALL
SELECT DISTINCT batch_id, 's3a://songs-warehouse/song_table/' ||
       CASE WHEN starts_with(batch_id, 'batch_id=') THEN batch_id ELSE 'batch_id=' || batch_id END, true
FROM song_table WHERE batch_id NOT IN (SELECT batch_id FROM table_partitions)
