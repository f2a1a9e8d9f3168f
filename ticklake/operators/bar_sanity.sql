-- uses: traded_bars
SELECT symbol, date, problem FROM (
  SELECT symbol, date,
         CASE WHEN open IS NULL OR close IS NULL OR high IS NULL OR low IS NULL THEN 'null_price'
              WHEN open < low OR open > high OR close < low OR close > high OR low > high THEN 'out_of_range'
         END AS problem
  FROM traded_bars
) b
WHERE problem IS NOT NULL
