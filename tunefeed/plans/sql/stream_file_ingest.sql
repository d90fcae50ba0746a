-- Valid records of CSV objects, as ingested.
SELECT r.object_id, r.line_no,
       translate(r.artist, chr(9)||chr(13)||chr(10), '   ') AS artist,
       translate(r.title, chr(9)||chr(13)||chr(10), '   ') AS title,
       TRY_CAST(regexp_replace(r.year, '[^0-9]', '', 'g') AS INTEGER) AS year
FROM song_rows r WHERE r.object_id IN (SELECT object_id FROM source_objects WHERE lower(object_key) LIKE '%.csv')
  AND r.title IS NOT NULL AND r.artist IS NOT NULL
  AND coalesce(TRY_CAST(regexp_replace(r.year, '[^0-9]', '', 'g') AS INTEGER) BETWEEN 1000 AND {max_year}, false)
