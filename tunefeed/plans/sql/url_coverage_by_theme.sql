-- Valid records per normalized theme and how many carry a usable track link.
WITH v AS (
  SELECT nullif(lower(trim(replace(theme, chr(8203), ''), chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288))), '') AS theme, trim(spotify_url, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS t FROM song_rows WHERE title IS NOT NULL AND artist IS NOT NULL AND coalesce(TRY_CAST(regexp_replace(year, '[^0-9]', '', 'g') AS INTEGER) BETWEEN 1000 AND {max_year}, false)),
c AS (
  SELECT theme,
    CASE WHEN regexp_matches(t, '^https?://') AND contains(t, '/track/')
           THEN regexp_extract(t, '(?s)^.*/track/([^?#]*)', 1)
         WHEN starts_with(t, 'listen:track:') THEN substr(t, 14) END AS cand
  FROM v)
SELECT theme, count(*) AS records,
  count(*) FILTER (WHERE regexp_full_match(cand, '[A-Za-z0-9]{22}')) AS linked,
  count(*) FILTER (WHERE regexp_full_match(cand, '[A-Za-z0-9]{22}')) / count(*) AS share
FROM c GROUP BY theme
