WITH m AS (
  SELECT id, symbol FROM company_master WHERE symbol IS NOT NULL
), t AS (
  SELECT DISTINCT term FROM search_terms WHERE term IS NOT NULL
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
         min(id) FILTER (WHERE t4) AS m4, min(id) FILTER (WHERE t5) AS m5,
         list(id ORDER BY id) FILTER (WHERE t5) AS l5
  FROM h GROUP BY term
), r AS (
  SELECT s.request_id, s.term, COALESCE(s.strict, false) AS strict, s.getmax,
         COALESCE(c.h1, 0) AS h1, COALESCE(c.h2, 0) AS h2, COALESCE(c.h3, 0) AS h3,
         COALESCE(c.h4, 0) AS h4, COALESCE(c.h5, 0) AS h5,
         c.m1, c.m2, c.m3, c.m4, c.m5, c.l5
  FROM search_terms s LEFT JOIN c ON s.term = c.term
), d AS (
  SELECT *,
         CASE WHEN term IS NULL THEN NULL
              WHEN getmax > 1 THEN CASE WHEN h5 > 0 THEN 5 END
              WHEN h1 > 0 THEN 1
              WHEN strict THEN NULL
              WHEN h2 > 0 THEN 2 WHEN h3 > 0 THEN 3 WHEN h4 > 0 THEN 4 WHEN h5 > 0 THEN 5 END AS tier
  FROM r
), e AS (
  SELECT *,
         CASE tier WHEN 1 THEN h1 WHEN 2 THEN h2 WHEN 3 THEN h3 WHEN 4 THEN h4 WHEN 5 THEN h5 ELSE 0 END AS hits,
         CASE tier WHEN 1 THEN m1 WHEN 2 THEN m2 WHEN 3 THEN m3 WHEN 4 THEN m4 WHEN 5 THEN m5 END AS first_id
  FROM d
)
SELECT request_id, CAST(tier AS INTEGER) AS tier, CAST(hits AS BIGINT) AS hits,
       CAST(CASE WHEN hits = 1 THEN first_id ELSE 0 END AS BIGINT) AS id,
       CASE WHEN hits = 1 OR (hits > 1 AND hits < getmax)
            THEN CASE WHEN getmax > 1 THEN l5 ELSE [first_id] END
            ELSE CAST([] AS BIGINT[]) END AS ids
FROM e
