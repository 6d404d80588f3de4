-- uses: closes
WITH days AS (
  SELECT id,
         unnest(generate_series(min(market_date), max(market_date), INTERVAL 1 DAY))::DATE AS day
  FROM closes GROUP BY id
)
SELECT days.id, day AS market_date, close_price, closes.market_date AS price_date,
       (day - closes.market_date)::INTEGER AS stale_days
FROM days
ASOF JOIN closes ON closes.id = days.id AND day >= closes.market_date
