-- Valid records per normalized theme and decade, with the share of the decade.
SELECT theme, decade, count(*) AS records,
       count(*) / sum(count(*)) OVER (PARTITION BY decade) AS share
FROM (SELECT nullif(lower(trim(replace(theme, chr(8203), ''), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))), '') AS theme, (TRY_CAST(regexp_replace(year, '[^0-9]', '', 'g') AS INTEGER) // 10) * 10 AS decade FROM song_rows WHERE title IS NOT NULL AND artist IS NOT NULL AND coalesce(TRY_CAST(regexp_replace(year, '[^0-9]', '', 'g') AS INTEGER) BETWEEN 1000 AND {max_year}, false))
GROUP BY theme, decade
