-- uses: build_companies
WITH held AS (
  SELECT symbol, count(*) AS held, arg_min({'name': name, 'mid': mid, 'pea': pea}, id) AS r
  FROM company_master WHERE symbol IS NOT NULL GROUP BY symbol
)
SELECT coalesce(h.symbol, b.symbol) AS symbol,
       CASE WHEN h.symbol IS NULL THEN 'new' WHEN h.held > 1 THEN 'duplicate' WHEN b.symbol IS NULL THEN 'gone'
            WHEN (h.r.name, h.r.mid, h.r.pea) IS DISTINCT FROM (b.name, b.mid, b.pea) THEN 'changed' ELSE 'same' END AS status,
       h.r.name AS old_name, b.name AS new_name
FROM held h FULL JOIN build_companies b ON h.symbol = b.symbol
