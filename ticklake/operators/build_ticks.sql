-- uses: priced_quotes, build_companies
SELECT q.ts AS date, k.id AS cid, q.price AS value, q.volume
FROM priced_quotes q LEFT JOIN build_companies k ON q.symbol = k.symbol
WHERE q.volume > 0
