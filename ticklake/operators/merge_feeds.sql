-- uses: feed_listings
SELECT symbol, feed, name
FROM (
  SELECT symbol, feed, name,
         row_number() OVER (PARTITION BY symbol ORDER BY
           CASE feed WHEN 'compA' THEN 0 WHEN 'compB' THEN 1 WHEN 'peapme' THEN 2 ELSE 3 END DESC) AS rn
  FROM feed_listings WHERE kept
) m
WHERE rn = 1
