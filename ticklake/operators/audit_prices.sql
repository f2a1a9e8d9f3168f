-- uses: priced_quotes
SELECT class, count(*) AS quotes FROM (
  SELECT CASE WHEN last IS NULL THEN 'missing'
              WHEN price IS NULL THEN 'invalid'
              WHEN price <= 0 THEN 'non_positive'
              WHEN contains(last, '(s)') THEN 'subscription'
              WHEN contains(last, '(c)') THEN 'cum_dividend'
              ELSE 'plain' END AS class
  FROM priced_quotes
) c GROUP BY class
