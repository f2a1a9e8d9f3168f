-- uses: read_snapshots
WITH m AS (
  SELECT id, symbol FROM company_master WHERE symbol IS NOT NULL
), t AS (
  SELECT DISTINCT symbol AS term FROM read_snapshots WHERE symbol IS NOT NULL
), h AS (
  SELECT t.term, m.id,
         m.symbol = t.term AS t1,
         lower(m.symbol) LIKE lower(t.term) AS t2,
         m.symbol LIKE t.term || '%' AS t3,
         m.symbol LIKE '%' || t.term || '%' AS t4,
         lower(m.symbol) LIKE lower('%' || t.term || '%') AS t5
  FROM t CROSS JOIN m
), c AS (
  SELECT term,
         count(*) FILTER (WHERE t1) AS h1, count(*) FILTER (WHERE t2) AS h2, count(*) FILTER (WHERE t3) AS h3,
         count(*) FILTER (WHERE t4) AS h4, count(*) FILTER (WHERE t5) AS h5,
         min(id) FILTER (WHERE t1) AS m1, min(id) FILTER (WHERE t2) AS m2, min(id) FILTER (WHERE t3) AS m3,
         min(id) FILTER (WHERE t4) AS m4, min(id) FILTER (WHERE t5) AS m5
  FROM h GROUP BY term
), r AS (
  SELECT t.term, COALESCE(h1, 0) h1, COALESCE(h2, 0) h2, COALESCE(h3, 0) h3, COALESCE(h4, 0) h4,
         COALESCE(h5, 0) h5, m1, m2, m3, m4, m5
  FROM t LEFT JOIN c ON t.term = c.term
)
SELECT term AS symbol, CAST(id AS BIGINT) AS id, id <> 0 AS known FROM (
  SELECT term,
         CASE WHEN h1 > 0 THEN (CASE WHEN h1 = 1 THEN m1 ELSE 0 END)
              WHEN h2 > 0 THEN (CASE WHEN h2 = 1 THEN m2 ELSE 0 END)
              WHEN h3 > 0 THEN (CASE WHEN h3 = 1 THEN m3 ELSE 0 END)
              WHEN h4 > 0 THEN (CASE WHEN h4 = 1 THEN m4 ELSE 0 END)
              WHEN h5 > 0 THEN (CASE WHEN h5 = 1 THEN m5 ELSE 0 END)
              ELSE 0 END AS id
  FROM r
) k
