-- uses: build_companies
SELECT name, count(*) AS companies, list(id ORDER BY id) AS ids
FROM build_companies WHERE name IS NOT NULL
GROUP BY name HAVING count(*) >= 2
