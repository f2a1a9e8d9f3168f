-- uses: pending_files, daily_bars, upsert_companies
SELECT d.symbol, d.date, u.cid, d.open, d.close, d.high, d.low, d.volume
FROM daily_bars d
LEFT JOIN (SELECT symbol, min(id) AS cid FROM upsert_companies GROUP BY symbol) u ON d.symbol = u.symbol
WHERE d.volume > 0 AND d.date IN (SELECT DISTINCT day FROM pending_files)
