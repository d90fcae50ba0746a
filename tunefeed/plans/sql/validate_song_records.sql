-- Validity flag of every record.
SELECT object_id, line_no, title IS NOT NULL AND artist IS NOT NULL AND coalesce(TRY_CAST(regexp_replace(year, '[^0-9]', '', 'g') AS INTEGER) BETWEEN 1000 AND {max_year}, false) AS is_valid FROM song_rows
