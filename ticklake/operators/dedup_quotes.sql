-- uses: priced_quotes
SELECT ts, symbol, last, volume, path, feed, name, index_symbol FROM (
  SELECT *, row_number() OVER (PARTITION BY ts, symbol, last, volume
                               ORDER BY rank DESC, path, name NULLS FIRST, index_symbol NULLS FIRST) AS rn
  FROM priced_quotes
) d WHERE rn = 1
