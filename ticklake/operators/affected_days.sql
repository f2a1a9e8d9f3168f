-- uses: snapshot_manifest, pending_files
SELECT p.day, p.pending, COALESCE(l.loaded, 0) AS loaded
FROM (SELECT day, count(*) AS pending FROM pending_files GROUP BY day) p
LEFT JOIN (SELECT day, count(*) AS loaded FROM snapshot_manifest
           WHERE bytes > 0 AND path IN (SELECT name FROM file_done) GROUP BY day) l ON p.day = l.day
