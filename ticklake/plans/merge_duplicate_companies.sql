-- uses: read_snapshots
WITH held AS (
  SELECT symbol, list_sort(list(id)) AS ids FROM company_master WHERE symbol IS NOT NULL GROUP BY symbol HAVING count(*) >= 2
)
SELECT symbol, ids[1] AS kept_id, ids[2:] AS dropped_ids,
       (SELECT count(*) FROM read_snapshots q WHERE q.symbol = held.symbol AND q.volume > 0) AS ticks
FROM held
