-- uses: closes, newest_fetch
WITH trades AS (
  SELECT DISTINCT * FROM portfolio_trades
), days AS (
  SELECT portfolio_id,
    unnest(generate_series(min(traded_at)::DATE, (FROM newest_fetch)::DATE, INTERVAL 1 DAY))::DATE
      AS day
  FROM trades GROUP BY portfolio_id
), positions AS (
  SELECT portfolio_id, day, asset_id, sum(quantity) AS held
  FROM days JOIN trades USING (portfolio_id)
  WHERE traded_at::DATE <= day
  GROUP BY ALL
)
SELECT portfolio_id, day AS market_date, count(*) FILTER (held <> 0) AS holdings,
       count(*) FILTER (held <> 0 AND close_price IS NULL) AS unpriced_holdings,
       coalesce(sum(held * close_price), 0) AS market_value
FROM positions
ASOF LEFT JOIN closes ON id = asset_id AND day >= closes.market_date
GROUP BY portfolio_id, day
