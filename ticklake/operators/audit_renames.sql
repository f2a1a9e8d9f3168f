-- uses: priced_quotes
WITH nf AS (
  SELECT symbol, upper(trim(nfc_normalize(name))) AS form
  FROM priced_quotes WHERE symbol IS NOT NULL AND name IS NOT NULL
), renamed AS (
  SELECT symbol, count(DISTINCT form) AS names FROM nf GROUP BY symbol HAVING count(DISTINCT form) >= 2
), latest AS (
  SELECT symbol, upper(trim(nfc_normalize(name))) AS latest_name FROM (
    SELECT symbol, name, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, rank DESC, path DESC, name DESC) AS rn
    FROM priced_quotes WHERE symbol IS NOT NULL AND name IS NOT NULL) x
  WHERE rn = 1
)
SELECT r.symbol, r.names, l.latest_name FROM renamed r JOIN latest l ON r.symbol = l.symbol
