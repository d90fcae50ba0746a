-- Valid records of CSV objects per year before 2000.
SELECT TRY_CAST(regexp_replace(year, '[^0-9]', '', 'g') AS INTEGER) AS year, count(*) AS count
FROM song_rows r JOIN source_objects s USING (object_id)
WHERE lower(s.object_key) LIKE '%.csv' AND title IS NOT NULL AND artist IS NOT NULL AND coalesce(TRY_CAST(regexp_replace(year, '[^0-9]', '', 'g') AS INTEGER) BETWEEN 1000 AND {max_year}, false) AND TRY_CAST(regexp_replace(year, '[^0-9]', '', 'g') AS INTEGER) < 2000
GROUP BY 1 ORDER BY 1
