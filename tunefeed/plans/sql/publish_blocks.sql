-- The published messages: object key and block text.
WITH r AS (
  SELECT r.object_id, s.object_key, r.line_no, CASE WHEN translate(theme, chr(13)||chr(10), '  ') IS NULL THEN '' WHEN contains(translate(theme, chr(13)||chr(10), '  '), ',') OR contains(translate(theme, chr(13)||chr(10), '  '), '"') THEN '"' || replace(translate(theme, chr(13)||chr(10), '  '), '"', '""') || '"' ELSE translate(theme, chr(13)||chr(10), '  ') END || ',' || CASE WHEN translate(title, chr(13)||chr(10), '  ') IS NULL THEN '' WHEN contains(translate(title, chr(13)||chr(10), '  '), ',') OR contains(translate(title, chr(13)||chr(10), '  '), '"') THEN '"' || replace(translate(title, chr(13)||chr(10), '  '), '"', '""') || '"' ELSE translate(title, chr(13)||chr(10), '  ') END || ',' || CASE WHEN translate(artist, chr(13)||chr(10), '  ') IS NULL THEN '' WHEN contains(translate(artist, chr(13)||chr(10), '  '), ',') OR contains(translate(artist, chr(13)||chr(10), '  '), '"') THEN '"' || replace(translate(artist, chr(13)||chr(10), '  '), '"', '""') || '"' ELSE translate(artist, chr(13)||chr(10), '  ') END || ',' || CASE WHEN translate(year, chr(13)||chr(10), '  ') IS NULL THEN '' WHEN contains(translate(year, chr(13)||chr(10), '  '), ',') OR contains(translate(year, chr(13)||chr(10), '  '), '"') THEN '"' || replace(translate(year, chr(13)||chr(10), '  '), '"', '""') || '"' ELSE translate(year, chr(13)||chr(10), '  ') END || ',' || CASE WHEN translate(spotify_url, chr(13)||chr(10), '  ') IS NULL THEN '' WHEN contains(translate(spotify_url, chr(13)||chr(10), '  '), ',') OR contains(translate(spotify_url, chr(13)||chr(10), '  '), '"') THEN '"' || replace(translate(spotify_url, chr(13)||chr(10), '  '), '"', '""') || '"' ELSE translate(spotify_url, chr(13)||chr(10), '  ') END AS line,
         row_number() OVER (PARTITION BY r.object_id ORDER BY r.line_no) AS pos
  FROM song_rows r JOIN source_objects s USING (object_id) WHERE lower(s.object_key) LIKE '%.csv')
SELECT any_value(object_key) AS msg_key, string_agg(line, chr(10) ORDER BY line_no) AS value
FROM r GROUP BY object_id, (pos - 1) // 10
