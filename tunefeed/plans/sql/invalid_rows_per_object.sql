-- Records and invalid records per object.
SELECT r.object_id, s.object_key, r.records, r.invalid, r.invalid / r.records AS invalid_share
FROM (SELECT object_id, count(*) AS records, count(*) FILTER (WHERE NOT (title IS NOT NULL AND artist IS NOT NULL AND coalesce(TRY_CAST(regexp_replace(year, '[^0-9]', '', 'g') AS INTEGER) BETWEEN 1000 AND {max_year}, false))) AS invalid
      FROM song_rows GROUP BY object_id) r
LEFT JOIN source_objects s USING (object_id)
