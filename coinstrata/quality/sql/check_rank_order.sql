-- uses: dedup_quotes
SELECT fetched_at, id, market_cap_rank, market_cap,
       rank() OVER (PARTITION BY fetched_at ORDER BY market_cap_rank) AS place_by_rank,
       rank() OVER (PARTITION BY fetched_at ORDER BY market_cap DESC) AS place_by_cap
FROM dedup_quotes
WHERE market_cap > 0 AND market_cap_rank <> 999
QUALIFY place_by_rank <> place_by_cap
