-- uses: read_snapshots
WITH snapshots AS (
  SELECT feed, symbol, ts, max(volume) AS volume FROM read_snapshots
  WHERE symbol IS NOT NULL AND volume IS NOT NULL GROUP BY feed, symbol, ts
), neighbours AS (
  SELECT feed, volume, lag(volume) OVER (PARTITION BY feed, symbol, CAST(ts AS DATE) ORDER BY ts) AS before FROM snapshots
)
SELECT feed, count(*) AS pairs, count(*) FILTER (WHERE volume < before) AS falls,
       count(*) FILTER (WHERE volume < before) / count(*) AS fall_share
FROM neighbours WHERE before IS NOT NULL GROUP BY feed
