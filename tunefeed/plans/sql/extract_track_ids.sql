-- Link form and track id of every record with a URL.
WITH u AS (
  SELECT object_id, line_no, trim(spotify_url, chr(9)||chr(10)||chr(11)||chr(12)||chr(13)||chr(28)||chr(29)||chr(30)||chr(31)||chr(32)||chr(133)||chr(160)||chr(5760)||chr(8192)||chr(8193)||chr(8194)||chr(8195)||chr(8196)||chr(8197)||chr(8198)||chr(8199)||chr(8200)||chr(8201)||chr(8202)||chr(8232)||chr(8233)||chr(8239)||chr(8287)||chr(12288)) AS t FROM song_rows WHERE spotify_url IS NOT NULL),
c AS (
  SELECT object_id, line_no,
    CASE WHEN regexp_matches(t, '^https?://') AND contains(t, '/track/') THEN 'web'
         WHEN starts_with(t, 'listen:track:') THEN 'uri' END AS kind,
    CASE WHEN regexp_matches(t, '^https?://') AND contains(t, '/track/')
           THEN regexp_extract(t, '(?s)^.*/track/([^?#]*)', 1)
         WHEN starts_with(t, 'listen:track:') THEN substr(t, 14) END AS cand
  FROM u)
SELECT object_id, line_no,
  CASE WHEN regexp_full_match(cand, '[A-Za-z0-9]{22}') THEN kind ELSE 'invalid' END AS form,
  CASE WHEN regexp_full_match(cand, '[A-Za-z0-9]{22}') THEN cand END AS track_id
FROM c
