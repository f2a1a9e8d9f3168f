-- uses: read_snapshots
SELECT *,
       CASE feed WHEN 'compA' THEN 0 WHEN 'compB' THEN 1 WHEN 'peapme' THEN 2 WHEN 'amsterdam' THEN 3 END AS rank,
       CASE WHEN regexp_full_match(replace(split_part(last, '(', 1), ' ', ''),
                                   '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
            THEN TRY_CAST(replace(split_part(last, '(', 1), ' ', '') AS DOUBLE) END AS price
FROM read_snapshots
