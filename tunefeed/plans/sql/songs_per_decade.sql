-- Valid records and distinct songs per decade.
SELECT decade, count(*) AS records, count(DISTINCT (artist, title)) AS songs
FROM (SELECT (TRY_CAST(regexp_replace(year, '[^0-9]', '', 'g') AS INTEGER) // 10) * 10 AS decade, artist, title FROM song_rows WHERE title IS NOT NULL AND artist IS NOT NULL AND coalesce(TRY_CAST(regexp_replace(year, '[^0-9]', '', 'g') AS INTEGER) BETWEEN 1000 AND {max_year}, false))
GROUP BY decade
