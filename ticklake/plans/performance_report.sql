-- uses: traded_bars, build_companies
WITH moves AS (
  SELECT cid, year(date) AS year, date, close, ln(close / lag(close) OVER s) AS change,
         1 - close / max(close) OVER (s ROWS UNBOUNDED PRECEDING) AS fall
  FROM traded_bars WHERE cid IS NOT NULL AND close > 0
  WINDOW s AS (PARTITION BY cid, year(date) ORDER BY date)
)
SELECT m.cid, any_value(c.symbol) AS symbol, any_value(c.name) AS name, m.year, count(*) AS bars,
       arg_max(close, date) / arg_min(close, date) - 1 AS total_return,
       stddev_samp(change) AS volatility, max(fall) AS max_drawdown
FROM moves m JOIN build_companies c ON c.id = m.cid GROUP BY m.cid, m.year HAVING count(*) >= 2
