-- The time of the newest snapshot.
SELECT max(fetched_at) AS fetched_at FROM market_snapshots
