-- uses: read_snapshots
SELECT class, count(*) AS quotes FROM (
  SELECT CASE WHEN volume IS NULL THEN 'missing' WHEN volume < 0 THEN 'negative'
              WHEN volume = 0 THEN 'zero' ELSE 'positive' END AS class
  FROM read_snapshots
) c GROUP BY class
