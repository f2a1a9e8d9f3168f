-- uses: build_ticks, build_companies
WITH hours AS (
  SELECT CASE c.mid WHEN 6 THEN 'amsterdam' WHEN 10 THEN 'bruxelle' WHEN 11 THEN 'paris' END AS alias, hour(t.date) AS hour,
         count(*) AS ticks, count(DISTINCT t.cid) AS companies, sum(t.volume) AS volume, sum(t.value * t.volume) AS turnover
  FROM build_ticks t JOIN build_companies c ON c.id = t.cid GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY alias ORDER BY volume DESC, hour) = 1 AS busiest FROM hours
