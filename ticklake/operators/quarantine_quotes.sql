-- uses: priced_quotes
SELECT path, ts, symbol, last, volume,
       CASE WHEN symbol IS NULL OR NOT regexp_full_match(symbol, '[A-Za-z0-9_.-]+') THEN 'bad_symbol'
            WHEN symbol IS DISTINCT FROM index_symbol THEN 'index_mismatch'
            WHEN name IS NULL THEN 'missing_name'
            WHEN price IS NULL THEN 'bad_price'
            WHEN volume IS NULL OR volume < 0 THEN 'bad_volume' END AS reason
FROM priced_quotes
