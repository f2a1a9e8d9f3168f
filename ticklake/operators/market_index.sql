-- uses: traded_bars, build_companies
WITH moved AS (
  SELECT cid, date, close / lag(close) OVER (PARTITION BY cid ORDER BY date) - 1 AS change
  FROM traded_bars WHERE cid IS NOT NULL AND close > 0 AND regexp_full_match(symbol, '[A-Za-z0-9_.-]+')
), days AS (
  SELECT CASE c.mid WHEN 6 THEN 'amsterdam' WHEN 10 THEN 'bruxelle' WHEN 11 THEN 'paris' END AS alias, date, avg(change) AS change,
         count(*) FILTER (change > 0) AS risers, count(*) FILTER (change < 0) AS fallers
  FROM moved m JOIN build_companies c ON c.id = m.cid WHERE change IS NOT NULL AND c.mid IN (6, 10, 11) GROUP BY ALL
)
SELECT alias, date, change, 100 * product(1 + change) OVER (PARTITION BY alias ORDER BY date) AS level, risers, fallers FROM days
