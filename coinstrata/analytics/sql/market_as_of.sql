-- uses: cleaned
WITH midnights AS (
  SELECT unnest(
    generate_series(min(fetched_at)::DATE + 1, max(fetched_at)::DATE + 1, INTERVAL 1 DAY)
  ) AS as_of
  FROM market_snapshots
), in_force AS (
  SELECT as_of,
         (SELECT max(fetched_at) FROM market_snapshots WHERE fetched_at <= as_of) AS fetched_at
  FROM midnights
)
SELECT as_of, fetched_at, id, symbol, current_price, market_cap, market_cap_rank,
       market_cap_category
FROM in_force
JOIN cleaned USING (fetched_at)
