-- uses: snapshot_manifest, read_snapshots
SELECT f.feed, f.day, f.files, COALESCE(q.n, 0) AS "rows", COALESCE(q.symbols, 0) AS symbols, f.first_ts, f.last_ts
FROM (SELECT feed, day, count(*) AS files, min(ts) AS first_ts, max(ts) AS last_ts
      FROM snapshot_manifest GROUP BY feed, day) f
LEFT JOIN (SELECT feed, CAST(ts AS DATE) AS day, count(*) AS n, count(DISTINCT symbol) AS symbols
           FROM read_snapshots GROUP BY feed, CAST(ts AS DATE)) q ON f.feed = q.feed AND f.day = q.day
