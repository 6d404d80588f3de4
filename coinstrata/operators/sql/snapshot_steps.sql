-- Every snapshot but the first, with the time of the one before it.
SELECT fetched_at, lag(fetched_at) OVER (ORDER BY fetched_at) AS previous_fetched_at
FROM (SELECT DISTINCT fetched_at FROM market_snapshots)
QUALIFY previous_fetched_at IS NOT NULL
