-- Records whose title and artist are both present.
SELECT object_id, line_no, title, artist FROM song_rows
WHERE title IS NOT NULL AND artist IS NOT NULL
