SELECT path, reason, dir_year, file_year FROM (
  SELECT path,
         CASE WHEN any_ts IS NOT NULL AND known_ts IS NULL AND NOT known_shape THEN 'unknown_feed'
              WHEN known_ts IS NULL THEN 'malformed'
              WHEN year(known_ts) <> folder THEN 'year_mismatch' END AS reason,
         folder AS dir_year,
         CAST(year(name_ts) AS INTEGER) AS file_year
  FROM (
    SELECT path,
           TRY_CAST(regexp_extract(path, '^([0-9]{4})/', 1) AS INTEGER) AS folder,
           regexp_matches(path, '^[0-9]{4}/(compA|compB|peapme|amsterdam) ') AS known_shape,
           CASE WHEN regexp_full_match(regexp_extract(path, '^[0-9]{4}/(compA|compB|peapme|amsterdam) ([^.]*)', 2),
                                       '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(regexp_extract(path, '^[0-9]{4}/(compA|compB|peapme|amsterdam) ([^.]*)', 2),
                                  '%Y-%m-%d %H:%M:%S') END AS known_ts,
           CASE WHEN regexp_full_match(regexp_extract(path, '^[0-9]{4}/[^ ]* ([^.]*)', 1),
                                       '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(regexp_extract(path, '^[0-9]{4}/[^ ]* ([^.]*)', 1), '%Y-%m-%d %H:%M:%S') END AS any_ts,
           CASE WHEN regexp_full_match(regexp_extract(path, '^[^/]*/[^ ]* ([^.]*)', 1),
                                       '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(regexp_extract(path, '^[^/]*/[^ ]* ([^.]*)', 1), '%Y-%m-%d %H:%M:%S') END AS name_ts
    FROM snapshot_files
  ) p
) r
WHERE reason IS NOT NULL
