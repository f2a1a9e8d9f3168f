-- uses: snapshot_manifest
SELECT path, feed, day, bytes, CASE WHEN bytes = 0 THEN 'empty' ELSE 'no_rows' END AS reason
FROM snapshot_manifest WHERE path NOT IN (SELECT DISTINCT path FROM snapshot_quotes WHERE path IS NOT NULL)
