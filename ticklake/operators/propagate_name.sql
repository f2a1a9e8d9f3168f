-- uses: priced_quotes
SELECT q.path, q.symbol, q.name, l.latest_name
FROM priced_quotes q
LEFT JOIN (
  SELECT symbol, name AS latest_name FROM (
    SELECT symbol, name, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, rank DESC, path DESC, name DESC) AS rn
    FROM priced_quotes WHERE symbol IS NOT NULL AND name IS NOT NULL) x
  WHERE rn = 1
) l ON q.symbol = l.symbol
