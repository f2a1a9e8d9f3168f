SELECT symbol, list(id ORDER BY id) AS ids, count(DISTINCT name) AS names
FROM company_master WHERE symbol IS NOT NULL
GROUP BY symbol HAVING count(*) >= 2
