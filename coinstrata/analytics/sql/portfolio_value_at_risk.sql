-- uses: quotes, daily_returns
WITH holdings AS (
  SELECT portfolio_id, asset_id AS id, sum(quantity)::DOUBLE AS held
  FROM (SELECT DISTINCT * FROM portfolio_trades)
  GROUP BY ALL
), last_prices AS (
  SELECT id, arg_max(price, fetched_at) AS price FROM quotes GROUP BY id
), losses AS (
  SELECT portfolio_id, market_date, count(*) AS holdings,
         count(*) FILTER (price IS NULL) AS unpriced_holdings,
         if(market_date IS NULL, NULL, coalesce(sum(held * (-price * daily_return)), 0)) AS loss
  FROM holdings
  LEFT JOIN (SELECT DISTINCT market_date FROM daily_returns) ON true
  LEFT JOIN last_prices USING (id)
  LEFT JOIN daily_returns USING (id, market_date)
  WHERE held <> 0
  GROUP BY portfolio_id, market_date
)
SELECT portfolio_id, holdings, unpriced_holdings, count(market_date) AS days,
       quantile_cont(loss, 0.95) AS value_at_risk, max(loss) AS worst_loss,
       last(market_date ORDER BY loss, market_date) AS worst_date
FROM losses
GROUP BY ALL
