-- uses: pending_files
SELECT DISTINCT name FROM (
  SELECT name FROM file_done
  UNION ALL
  SELECT path AS name FROM pending_files WHERE path IN (SELECT path FROM snapshot_quotes)
) l
