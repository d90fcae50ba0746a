-- Valid records as the song table stores them.
SELECT object_id, line_no,
       translate(artist, chr(9)||chr(13)||chr(10), '   ') AS artist,
       translate(title, chr(9)||chr(13)||chr(10), '   ') AS title,
       TRY_CAST(regexp_replace(year, '[^0-9]', '', 'g') AS INTEGER) AS year
FROM song_rows WHERE title IS NOT NULL AND artist IS NOT NULL AND coalesce(TRY_CAST(regexp_replace(year, '[^0-9]', '', 'g') AS INTEGER) BETWEEN 1000 AND {max_year}, false)
