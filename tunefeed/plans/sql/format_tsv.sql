-- Valid records as artist, title and cleaned year joined by tabs.
SELECT object_id, line_no, translate(artist, chr(9)||chr(13)||chr(10), '   ') || chr(9) || translate(title, chr(9)||chr(13)||chr(10), '   ') || chr(9) || regexp_replace(year, '[^0-9]', '', 'g') AS line
FROM song_rows WHERE title IS NOT NULL AND artist IS NOT NULL AND coalesce(TRY_CAST(regexp_replace(year, '[^0-9]', '', 'g') AS INTEGER) BETWEEN 1000 AND {max_year}, false)
