-- The report as numbered console lines.
SELECT CAST(row_number() OVER (ORDER BY year) AS INTEGER) AS seq, CAST(year AS VARCHAR) || ' -> ' || CAST(count AS VARCHAR) AS line
FROM (SELECT year, count(*) AS count FROM song_table WHERE batch_id IN (SELECT batch_id FROM table_partitions) AND year < 2000 GROUP BY year)
