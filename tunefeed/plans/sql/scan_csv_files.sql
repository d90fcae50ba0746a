-- Records of CSV objects with their key.
SELECT r.object_id, s.object_key, r.line_no, r.theme, r.title, r.artist, r.year, r.spotify_url
FROM song_rows r JOIN source_objects s USING (object_id) WHERE lower(s.object_key) LIKE '%.csv'
