-- uses: read_snapshots
SELECT symbol, mid, CASE mid WHEN 6 THEN 'amsterdam' WHEN 10 THEN 'bruxelle' WHEN 11 THEN 'paris' END AS alias
FROM (
  SELECT DISTINCT symbol,
         CASE WHEN starts_with(symbol, 'FF11_') THEN 10 WHEN starts_with(symbol, '1rA') THEN 6 ELSE 11 END AS mid
  FROM read_snapshots WHERE symbol IS NOT NULL
) s
