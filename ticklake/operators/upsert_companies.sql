-- uses: build_companies, assign_company_ids
SELECT m.id, m.symbol,
       CASE WHEN b.symbol IS NOT NULL THEN b.name ELSE m.name END AS name,
       CASE WHEN b.symbol IS NOT NULL THEN b.mid ELSE m.mid END AS mid,
       CASE WHEN b.symbol IS NOT NULL THEN b.pea ELSE m.pea END AS pea
FROM company_master m LEFT JOIN build_companies b ON m.symbol = b.symbol
UNION ALL
SELECT a.id, a.symbol, b.name, b.mid, b.pea
FROM assign_company_ids a JOIN build_companies b ON a.symbol = b.symbol
