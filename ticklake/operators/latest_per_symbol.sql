-- uses: priced_quotes
SELECT symbol, path, feed, ts, index_symbol, name, last, volume
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, rank DESC, path DESC,
            index_symbol DESC NULLS LAST, name DESC NULLS LAST, last DESC NULLS LAST, volume DESC NULLS LAST) AS rn
  FROM priced_quotes WHERE symbol IS NOT NULL
) l
WHERE rn = 1
