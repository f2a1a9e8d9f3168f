-- uses: priced_quotes
SELECT 'index_symbol' AS "column", count(*) FILTER (WHERE index_symbol IS NULL) AS nulls, count(*) AS "rows" FROM priced_quotes
UNION ALL SELECT 'symbol', count(*) FILTER (WHERE symbol IS NULL), count(*) FROM priced_quotes
UNION ALL SELECT 'name', count(*) FILTER (WHERE name IS NULL), count(*) FROM priced_quotes
UNION ALL SELECT 'last', count(*) FILTER (WHERE last IS NULL), count(*) FROM priced_quotes
UNION ALL SELECT 'volume', count(*) FILTER (WHERE volume IS NULL), count(*) FROM priced_quotes
UNION ALL SELECT 'price', count(*) FILTER (WHERE price IS NULL), count(*) FROM priced_quotes
