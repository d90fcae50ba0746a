-- Valid records, distinct songs and repeats per year.
SELECT year, records, songs, records - songs AS repeats FROM (
  SELECT TRY_CAST(regexp_replace(year, '[^0-9]', '', 'g') AS INTEGER) AS year, count(*) AS records, count(DISTINCT (artist, title)) AS songs
  FROM song_rows WHERE title IS NOT NULL AND artist IS NOT NULL AND coalesce(TRY_CAST(regexp_replace(year, '[^0-9]', '', 'g') AS INTEGER) BETWEEN 1000 AND {max_year}, false) GROUP BY 1)
