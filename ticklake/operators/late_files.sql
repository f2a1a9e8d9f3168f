-- uses: snapshot_manifest
SELECT path, feed, ts, landed_at, CAST(date_diff('day', day, CAST(landed_at AS DATE)) AS INTEGER) AS days_late
FROM snapshot_manifest WHERE CAST(landed_at AS DATE) > day
