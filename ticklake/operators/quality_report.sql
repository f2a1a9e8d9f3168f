-- uses: audit_timestamps, unreadable_files, priced_quotes, audit_renames
SELECT 'malformed_file' AS "check", count(*) AS "count" FROM audit_timestamps WHERE reason = 'malformed'
UNION ALL SELECT 'unknown_feed', count(*) FROM audit_timestamps WHERE reason = 'unknown_feed'
UNION ALL SELECT 'year_mismatch', count(*) FROM audit_timestamps WHERE reason = 'year_mismatch'
UNION ALL SELECT 'unreadable_file', count(*) FROM unreadable_files
UNION ALL SELECT 'null_value', count(*) FROM priced_quotes
  WHERE index_symbol IS NULL OR symbol IS NULL OR name IS NULL OR last IS NULL OR volume IS NULL
UNION ALL SELECT 'index_mismatch', count(*) FROM priced_quotes WHERE symbol IS DISTINCT FROM index_symbol
UNION ALL SELECT 'invalid_price', count(*) FROM priced_quotes WHERE last IS NOT NULL AND price IS NULL
UNION ALL SELECT 'non_positive_price', count(*) FROM priced_quotes WHERE price <= 0
UNION ALL SELECT 'negative_volume', count(*) FROM priced_quotes WHERE volume < 0
UNION ALL SELECT 'zero_volume', count(*) FROM priced_quotes WHERE volume = 0
UNION ALL SELECT 'lower_case_name', count(*) FROM priced_quotes WHERE name IS NOT NULL AND name <> upper(name)
UNION ALL SELECT 'bad_symbol', count(*) FROM priced_quotes
  WHERE symbol IS NULL OR NOT regexp_full_match(symbol, '[A-Za-z0-9_.-]+')
UNION ALL SELECT 'renamed_symbol', count(*) FROM audit_renames
UNION ALL SELECT 'repeated_quote',
  (SELECT count(*) FROM priced_quotes) - (SELECT count(*) FROM (SELECT DISTINCT ts, symbol, last, volume FROM priced_quotes) d)
