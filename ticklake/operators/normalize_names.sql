-- uses: read_snapshots
SELECT name, upper(name) AS fixed_name, count(*) AS quotes
FROM read_snapshots WHERE name IS NOT NULL AND name <> upper(name)
GROUP BY name
