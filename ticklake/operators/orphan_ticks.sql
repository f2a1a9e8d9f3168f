-- uses: read_snapshots, build_companies
SELECT symbol, count(*) AS ticks
FROM read_snapshots
WHERE volume > 0 AND symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM build_companies)
GROUP BY symbol
