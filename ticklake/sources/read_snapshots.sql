-- uses: snapshot_manifest
SELECT q.path, m.feed, m.ts, m.dir_year, q.index_symbol, q.symbol, q.name, q.last, q.volume
FROM snapshot_quotes q JOIN snapshot_manifest m ON q.path = m.path
