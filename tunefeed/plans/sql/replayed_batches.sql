-- Groups of batches with the same multiset of rows.
WITH c AS (
  SELECT batch_id, count(*) AS rows,
         list((artist, title, year) ORDER BY artist NULLS FIRST, title NULLS FIRST, year NULLS FIRST) AS content
  FROM song_table GROUP BY batch_id)
SELECT list_sort(list(batch_id)) AS batch_ids, any_value(rows) AS rows
FROM c GROUP BY content HAVING count(*) >= 2
