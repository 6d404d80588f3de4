-- uses: valid_ticks
SELECT asset_id, time_bucket(INTERVAL 5 MINUTES, traded_at) AS period_start,
       first(price ORDER BY traded_at, tick_id) AS open_price,
       max(price) AS high_price, min(price) AS low_price,
       last(price ORDER BY traded_at, tick_id) AS close_price,
       count(*) AS ticks, sum(quantity) AS total_quantity,
       sum(price * quantity) / sum(quantity) AS avg_price
FROM valid_ticks
GROUP BY ALL
