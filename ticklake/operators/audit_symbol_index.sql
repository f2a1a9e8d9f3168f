-- uses: read_snapshots
SELECT path, ts, index_symbol, symbol FROM read_snapshots WHERE symbol IS DISTINCT FROM index_symbol
