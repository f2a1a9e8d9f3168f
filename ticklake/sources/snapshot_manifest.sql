SELECT path, feed, ts, CAST(ts AS DATE) AS day, dir_year, bytes, landed_at
FROM (
  SELECT path, bytes, landed_at,
         TRY_CAST(regexp_extract(path, '^([0-9]{4})/', 1) AS INTEGER) AS dir_year,
         regexp_extract(path, '^[0-9]{4}/(compA|compB|peapme|amsterdam) ', 1) AS feed,
         regexp_extract(path, '^[0-9]{4}/(compA|compB|peapme|amsterdam) ([^.]*)', 2) AS time_text,
         try_strptime(regexp_extract(path, '^[0-9]{4}/(compA|compB|peapme|amsterdam) ([^.]*)', 2),
                      '%Y-%m-%d %H:%M:%S') AS ts
  FROM snapshot_files
) f
WHERE feed <> ''
  AND regexp_full_match(time_text, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
  AND ts IS NOT NULL
