-- Records per year shape and how many of them are in range.
SELECT regexp_replace(year, '[0-9]', '9', 'g') AS shape, count(*) AS records,
       count(*) FILTER (WHERE TRY_CAST(regexp_replace(year, '[^0-9]', '', 'g') AS INTEGER) BETWEEN 1000 AND {max_year}) AS in_range
FROM song_rows GROUP BY 1
