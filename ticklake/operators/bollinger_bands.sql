-- uses: traded_bars
SELECT cid, date, close, m AS middle_band, m + 2 * s AS upper_band, m - 2 * s AS lower_band
FROM (
  SELECT cid, date, close,
         CASE WHEN count(*) OVER w = 10 AND count(close) OVER w = 10 THEN avg(close) OVER w END AS m,
         CASE WHEN count(*) OVER w = 10 AND count(close) OVER w = 10 THEN stddev_samp(close) OVER w END AS s
  FROM traded_bars WHERE cid IS NOT NULL
  WINDOW w AS (PARTITION BY cid ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
) b
