-- uses: read_snapshots
SELECT symbol, count(*) AS quotes FROM read_snapshots
WHERE symbol IS NULL OR NOT regexp_full_match(symbol, '[A-Za-z0-9_.-]+')
GROUP BY symbol
