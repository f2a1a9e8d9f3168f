-- uses: merge_feeds
SELECT row_number() OVER (ORDER BY symbol) AS id, symbol, name,
       CASE WHEN starts_with(symbol, 'FF11_') THEN 10 WHEN starts_with(symbol, '1rA') THEN 6 ELSE 11 END AS mid,
       feed = 'peapme' AS pea
FROM merge_feeds
