-- uses: read_snapshots
WITH RECURSIVE links AS (
  SELECT DISTINCT symbol, upper(trim(nfc_normalize(name))) AS form
  FROM read_snapshots WHERE symbol IS NOT NULL AND name IS NOT NULL
), pairs AS (
  SELECT DISTINCT a.symbol AS s1, b.symbol AS s2 FROM links a JOIN links b ON a.form = b.form
), reach(s, r) AS (
  SELECT s1, s2 FROM pairs
  UNION
  SELECT reach.s, pairs.s2 FROM reach JOIN pairs ON reach.r = pairs.s1
)
SELECT s AS symbol, min(r) AS group_id, count(DISTINCT r) AS size
FROM reach GROUP BY s HAVING count(DISTINCT r) >= 2
