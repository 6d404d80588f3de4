-- uses: dedup_quotes
WITH islands AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at)
          - row_number() OVER (PARTITION BY id, symbol, name ORDER BY fetched_at) AS island
  FROM dedup_quotes
  WHERE symbol IS NOT NULL AND name IS NOT NULL
), versions AS (
  SELECT id, symbol, name, min(fetched_at) AS valid_from, count(*) AS snapshots
  FROM islands GROUP BY id, symbol, name, island
)
SELECT id, (row_number() OVER in_order)::INTEGER AS version_number, symbol, name, valid_from,
       lead(valid_from) OVER in_order AS valid_to, snapshots
FROM versions
WINDOW in_order AS (PARTITION BY id ORDER BY valid_from)
