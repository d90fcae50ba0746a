-- Records per validation outcome, with the outcome's share.
WITH o AS (
  SELECT CASE
    WHEN title IS NULL THEN 'missing_title'
    WHEN artist IS NULL THEN 'missing_artist'
    WHEN year IS NULL THEN 'missing_year'
    WHEN regexp_replace(year, '[^0-9]', '', 'g') = '' THEN 'year_no_digits'
    WHEN NOT coalesce(TRY_CAST(regexp_replace(year, '[^0-9]', '', 'g') AS INTEGER) BETWEEN 1000 AND {max_year}, false) THEN 'year_out_of_range'
    ELSE 'valid' END AS outcome
  FROM song_rows)
SELECT outcome, count(*) AS records, count(*) / sum(count(*)) OVER () AS share
FROM o GROUP BY outcome
