-- The report after each registered batch.
WITH b AS (SELECT batch_id, row_number() OVER (ORDER BY added_at, batch_id) AS seq FROM table_partitions),
c AS (SELECT b.seq, t.year, count(*) AS n FROM song_table t JOIN b USING (batch_id)
      WHERE t.year < 2000 GROUP BY b.seq, t.year),
g AS (SELECT b.seq, y.year FROM b JOIN (SELECT year, min(seq) AS first FROM c GROUP BY year) y ON b.seq >= y.first)
SELECT b.batch_id, g.year, sum(coalesce(c.n, 0)) OVER (PARTITION BY g.year ORDER BY g.seq) AS count
FROM g JOIN b USING (seq) LEFT JOIN c ON c.seq = g.seq AND c.year = g.year
