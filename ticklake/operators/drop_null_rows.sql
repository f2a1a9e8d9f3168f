-- uses: priced_quotes
SELECT path, feed, ts, index_symbol, symbol, name, last, volume, price FROM priced_quotes
WHERE index_symbol IS NOT NULL AND symbol IS NOT NULL AND name IS NOT NULL AND last IS NOT NULL
  AND volume IS NOT NULL AND price IS NOT NULL
