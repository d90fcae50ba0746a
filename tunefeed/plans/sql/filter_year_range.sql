-- Records whose cleaned year is an integer within range.
SELECT object_id, line_no, y AS year
FROM (SELECT object_id, line_no, TRY_CAST(regexp_replace(year, '[^0-9]', '', 'g') AS INTEGER) AS y FROM song_rows)
WHERE y BETWEEN 1000 AND {max_year}
