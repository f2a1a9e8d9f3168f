-- uses: priced_quotes, build_companies
WITH dq AS (
  SELECT symbol, CAST(ts AS DATE) AS date, ts, rank, path, price, volume
  FROM priced_quotes WHERE symbol IS NOT NULL
), agg AS (
  SELECT symbol, date, max(price) AS high, min(price) AS low, CAST(sum(volume) AS BIGINT) AS volume
  FROM dq GROUP BY symbol, date
), firsts AS (
  SELECT symbol, date, price AS open FROM (
    SELECT symbol, date, price,
           row_number() OVER (PARTITION BY symbol, date ORDER BY ts, rank, path, price) AS rn
    FROM dq WHERE price IS NOT NULL) f
  WHERE rn = 1
), lasts AS (
  SELECT symbol, date, price AS close FROM (
    SELECT symbol, date, price,
           row_number() OVER (PARTITION BY symbol, date ORDER BY ts DESC, rank DESC, path DESC, price DESC) AS rn
    FROM dq WHERE price IS NOT NULL) l
  WHERE rn = 1
)
SELECT a.symbol, a.date, k.id AS cid, f.open, a.high, a.low, l.close, a.volume
FROM agg a
LEFT JOIN firsts f ON a.symbol = f.symbol AND a.date = f.date
LEFT JOIN lasts l ON a.symbol = l.symbol AND a.date = l.date
LEFT JOIN build_companies k ON a.symbol = k.symbol
