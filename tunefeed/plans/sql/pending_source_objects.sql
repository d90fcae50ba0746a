-- CSV objects never published or changed since.
SELECT s.object_id, s.object_key,
       CASE WHEN s.object_id IN (SELECT object_id FROM published_objects) THEN 'changed' ELSE 'new' END AS reason
FROM source_objects s
WHERE lower(s.object_key) LIKE '%.csv'
  AND NOT EXISTS (SELECT 1 FROM published_objects p WHERE p.object_id = s.object_id AND p.etag = s.etag)
