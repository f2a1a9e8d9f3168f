-- uses: snapshot_manifest
SELECT path, feed, day, landed_at FROM snapshot_manifest
WHERE bytes > 0 AND path NOT IN (SELECT name FROM file_done WHERE name IS NOT NULL)
