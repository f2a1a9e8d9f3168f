-- uses: bollinger_bands
WITH outside AS (
  SELECT cid, date, close, lower_band - close > 1e-9 * close AS buy FROM bollinger_bands
  WHERE close > 0 AND (lower_band - close > 1e-9 * close OR close - upper_band > 1e-9 * close)
), buys AS (
  SELECT cid, date, close, (SELECT min(s.date) FROM outside s WHERE s.cid = o.cid AND s.date > o.date AND NOT s.buy) AS sell_date
  FROM outside o WHERE buy
), trades AS (
  SELECT cid, sell_date, min(date) AS buy_date, arg_min(close, date) AS buy_price FROM buys GROUP BY cid, sell_date
)
SELECT t.cid, buy_date, buy_price, sell_date, s.close AS sell_price, s.close / buy_price - 1 AS gain
FROM trades t LEFT JOIN outside s ON s.cid = t.cid AND s.date = t.sell_date
