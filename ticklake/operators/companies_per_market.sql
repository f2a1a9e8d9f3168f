-- uses: build_companies
SELECT mid,
       CASE mid WHEN 6 THEN 'amsterdam' WHEN 10 THEN 'bruxelle' WHEN 11 THEN 'paris' END AS alias,
       count(*) AS companies, count(*) FILTER (WHERE pea) AS pea_companies
FROM build_companies GROUP BY mid
