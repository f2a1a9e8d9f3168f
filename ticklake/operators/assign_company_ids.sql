-- uses: build_companies
SELECT symbol,
       (SELECT COALESCE(max(id), 0) FROM company_master) + row_number() OVER (ORDER BY symbol) AS id
FROM build_companies
WHERE symbol NOT IN (SELECT symbol FROM company_master WHERE symbol IS NOT NULL)
