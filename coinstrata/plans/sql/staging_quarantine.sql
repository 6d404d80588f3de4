-- uses: cleaned, check_type_bounds
SELECT fetched_at, verdict, count(*) AS records, sum(market_cap) AS total_market_cap
FROM (
  SELECT fetched_at, market_cap,
    CASE WHEN id IS NULL THEN 'null_id'
         WHEN count(*) OVER (PARTITION BY fetched_at, id) > 1 THEN 'repeated_id'
         WHEN symbol IS NULL OR name IS NULL THEN 'missing_required'
         WHEN market_cap_rank <= 0 THEN 'invalid_rank'
         WHEN exceeds THEN 'out_of_bounds'
         ELSE 'accepted' END AS verdict
  FROM cleaned
  LEFT JOIN (SELECT DISTINCT fetched_at, id, true AS exceeds FROM check_type_bounds)
    USING (fetched_at, id)
)
GROUP BY ALL
