-- uses: read_snapshots
WITH nf AS (
  SELECT symbol, upper(trim(nfc_normalize(name))) AS form, ts
  FROM read_snapshots WHERE symbol IS NOT NULL AND name IS NOT NULL
), renamed AS (
  SELECT symbol FROM nf GROUP BY symbol HAVING count(DISTINCT form) >= 2
)
SELECT symbol, form AS name, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS quotes
FROM nf WHERE symbol IN (SELECT symbol FROM renamed)
GROUP BY symbol, form
