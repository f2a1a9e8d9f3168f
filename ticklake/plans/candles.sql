-- uses: join_listing
SELECT name, cid, date, open, close, high, low, volume,
       m AS middle_band, m + 2 * s AS upper_band, m - 2 * s AS lower_band
FROM (
  SELECT *,
         CASE WHEN count(*) OVER w = 10 AND count(close) OVER w = 10 THEN avg(close) OVER w END AS m,
         CASE WHEN count(*) OVER w = 10 AND count(close) OVER w = 10 THEN stddev_samp(close) OVER w END AS s
  FROM join_listing
  WHERE name IN ('VALEXIA', 'NORDANE GROUPE', 'BRUGEVA') AND alias IN ('paris', 'bruxelle')
    AND date BETWEEN DATE '2021-01-01' AND DATE '2021-12-31'
  WINDOW w AS (PARTITION BY cid ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
) c
