-- uses: read_snapshots, boundary_snapshots
WITH bq AS (
  SELECT * FROM read_snapshots WHERE path IN (SELECT path FROM boundary_snapshots)
), bl AS (
  SELECT feed, symbol, name FROM (
    SELECT feed, symbol, name,
           row_number() OVER (PARTITION BY feed, symbol ORDER BY ts DESC, path DESC, name DESC NULLS LAST) AS rn
    FROM bq WHERE symbol IS NOT NULL) x
  WHERE rn = 1 AND name IS NOT NULL
), bm AS (
  SELECT symbol, feed, name FROM (
    SELECT symbol, feed, name,
           row_number() OVER (PARTITION BY symbol ORDER BY
             CASE feed WHEN 'compA' THEN 0 WHEN 'compB' THEN 1 WHEN 'peapme' THEN 2 ELSE 3 END DESC) AS rn
    FROM bl) y
  WHERE rn = 1
)
SELECT row_number() OVER (ORDER BY symbol) AS id, symbol, name,
       CASE WHEN starts_with(symbol, 'FF11_') THEN 10 WHEN starts_with(symbol, '1rA') THEN 6 ELSE 11 END AS mid,
       feed = 'peapme' AS pea
FROM bm
