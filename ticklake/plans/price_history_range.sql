-- uses: build_ticks, build_companies
SELECT t.date, t.value, k.name, t.cid
FROM build_ticks t JOIN build_companies k ON t.cid = k.id
WHERE k.name IN ('NORDANE GROUPE', 'MONTÉRIA')
  AND CAST(t.date AS DATE) BETWEEN DATE '2022-03-01' AND DATE '2022-03-31'
