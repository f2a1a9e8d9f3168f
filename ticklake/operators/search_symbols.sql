WITH t AS (
  SELECT DISTINCT term FROM search_terms WHERE term IS NOT NULL
), h AS (
  SELECT t.term, m.id FROM t JOIN company_master m
    ON m.symbol IS NOT NULL AND lower(m.symbol) LIKE lower('%' || t.term || '%')
)
SELECT t.term, CAST(count(h.id) AS BIGINT) AS hits,
       COALESCE(list(h.id ORDER BY h.id) FILTER (WHERE h.id IS NOT NULL), CAST([] AS BIGINT[])) AS ids
FROM t LEFT JOIN h ON t.term = h.term
GROUP BY t.term
