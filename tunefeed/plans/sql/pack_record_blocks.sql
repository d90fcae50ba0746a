-- Each object's records cut into blocks of ten in line order.
SELECT object_id, CAST((pos - 1) // 10 AS INTEGER) AS block_no, min(line_no) AS first_line_no,
       max(line_no) AS last_line_no, CAST(count(*) AS INTEGER) AS line_count
FROM (SELECT object_id, line_no, row_number() OVER (PARTITION BY object_id ORDER BY line_no) AS pos FROM song_rows)
GROUP BY object_id, block_no
