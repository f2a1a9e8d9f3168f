-- uses: traded_bars, build_companies
SELECT t.date, t.cid, k.symbol, k.name,
       CASE k.mid WHEN 6 THEN 'amsterdam' WHEN 10 THEN 'bruxelle' WHEN 11 THEN 'paris' END AS alias,
       t.open, t.close, t.high, t.low, t.volume
FROM traded_bars t JOIN build_companies k ON t.cid = k.id
