-- uses: snapshot_manifest
SELECT path, feed, day, path = first_path AS is_first, path = last_path AS is_last
FROM (
  SELECT path, feed, day,
         min(path) OVER (PARTITION BY feed, day) AS first_path,
         max(path) OVER (PARTITION BY feed, day) AS last_path
  FROM snapshot_manifest
) b
WHERE path = first_path OR path = last_path
