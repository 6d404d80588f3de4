-- uses: valid_ticks
SELECT *, turnover / total_quantity AS avg_price,
       sum(turnover) OVER market / sum(total_quantity) OVER market AS market_avg_price,
       turnover / sum(turnover) OVER market AS turnover_share
FROM (
  SELECT traded_at::DATE AS trade_date, asset_id, venue, count(*) AS ticks,
         sum(quantity) AS total_quantity, sum(price * quantity) AS turnover
  FROM valid_ticks GROUP BY ALL
)
WINDOW market AS (PARTITION BY trade_date, asset_id)
