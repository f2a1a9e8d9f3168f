-- uses: build_ticks, build_companies
SELECT t.date, t.value, k.name
FROM build_ticks t JOIN build_companies k ON t.cid = k.id
WHERE k.name IN ('VALEXIA') AND k.mid = 11
