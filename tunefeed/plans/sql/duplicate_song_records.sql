-- Valid songs with at least two records.
SELECT artist, title, TRY_CAST(regexp_replace(year, '[^0-9]', '', 'g') AS INTEGER) AS year, count(*) AS copies, count(DISTINCT object_id) AS objects
FROM song_rows WHERE title IS NOT NULL AND artist IS NOT NULL AND coalesce(TRY_CAST(regexp_replace(year, '[^0-9]', '', 'g') AS INTEGER) BETWEEN 1000 AND {max_year}, false)
GROUP BY artist, title, TRY_CAST(regexp_replace(year, '[^0-9]', '', 'g') AS INTEGER) HAVING count(*) >= 2
