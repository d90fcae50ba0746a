-- Valid records per year with the running total.
SELECT year, count, sum(count) OVER (ORDER BY year) AS running_total
FROM (SELECT TRY_CAST(regexp_replace(year, '[^0-9]', '', 'g') AS INTEGER) AS year, count(*) AS count FROM song_rows WHERE title IS NOT NULL AND artist IS NOT NULL AND coalesce(TRY_CAST(regexp_replace(year, '[^0-9]', '', 'g') AS INTEGER) BETWEEN 1000 AND {max_year}, false) GROUP BY 1)
