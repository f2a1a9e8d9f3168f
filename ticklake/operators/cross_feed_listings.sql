-- uses: read_snapshots, merge_feeds
SELECT s.symbol, s.feeds, m.feed AS chosen_feed
FROM (
  SELECT symbol, list_sort(list_distinct(list(feed))) AS feeds
  FROM read_snapshots WHERE symbol IS NOT NULL
  GROUP BY symbol HAVING count(DISTINCT feed) >= 2
) s LEFT JOIN merge_feeds m ON s.symbol = m.symbol
