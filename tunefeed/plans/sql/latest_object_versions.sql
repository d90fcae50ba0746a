-- Latest upload per bucket and CSV key.
SELECT bucket, object_key, arg_max(object_id, (last_modified, object_id)) AS object_id,
       arg_max(etag, (last_modified, object_id)) AS etag, count(*) AS versions
FROM source_objects WHERE lower(object_key) LIKE '%.csv' GROUP BY bucket, object_key
