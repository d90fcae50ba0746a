-- Raw and cleaned year of every record.
SELECT object_id, line_no, year AS year_raw, regexp_replace(year, '[^0-9]', '', 'g') AS year_clean
FROM song_rows
