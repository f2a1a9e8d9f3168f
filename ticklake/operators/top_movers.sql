-- uses: traded_bars, build_companies
WITH moved AS (
  SELECT cid, date, close, close / lag(close) OVER (PARTITION BY cid ORDER BY date) - 1 AS change
  FROM traded_bars WHERE cid IS NOT NULL AND close > 0
), ranked AS (
  SELECT CASE c.mid WHEN 6 THEN 'amsterdam' WHEN 10 THEN 'bruxelle' WHEN 11 THEN 'paris' END AS alias, m.*, c.name,
         CASE WHEN change > 0 THEN 'up' ELSE 'down' END AS direction
  FROM moved m JOIN build_companies c ON c.id = m.cid WHERE change <> 0
)
SELECT alias, date, direction, rank, cid, name, close, change FROM (
  SELECT *, row_number() OVER (PARTITION BY alias, date, direction ORDER BY round(abs(change), 9) DESC, cid) AS rank FROM ranked
) r WHERE rank <= 5
