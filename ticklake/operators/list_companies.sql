-- uses: build_companies
SELECT id, name, id = (SELECT min(id) FROM build_companies) AS is_default FROM build_companies
