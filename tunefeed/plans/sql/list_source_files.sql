-- CSV objects of the listing.
SELECT object_id, bucket, object_key, size_bytes, last_modified FROM source_objects WHERE lower(object_key) LIKE '%.csv'
