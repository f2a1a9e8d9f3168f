-- uses: read_snapshots
SELECT q.path, q.symbol, q.feed, COALESCE(p.pea, false) AS pea
FROM read_snapshots q
LEFT JOIN (SELECT DISTINCT symbol, true AS pea FROM read_snapshots WHERE feed = 'peapme' AND symbol IS NOT NULL) p
  ON q.symbol = p.symbol
