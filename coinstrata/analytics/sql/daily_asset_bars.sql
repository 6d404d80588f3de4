-- uses: dedup_quotes
SELECT id, fetched_at::DATE AS market_date, count(*) AS quotes,
       first(current_price ORDER BY fetched_at) AS open_price,
       max(current_price) AS high_price, min(current_price) AS low_price,
       last(current_price ORDER BY fetched_at) AS close_price,
       last(market_cap ORDER BY fetched_at) AS close_market_cap,
       last(total_volume ORDER BY fetched_at) AS close_volume,
       last(market_cap_rank ORDER BY fetched_at) AS close_rank
FROM dedup_quotes
WHERE current_price > 0
GROUP BY ALL
