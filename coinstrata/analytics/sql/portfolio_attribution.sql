-- uses: quotes
WITH positions AS (
  SELECT portfolio_id, asset_id, sum(quantity) AS net_quantity,
         sum(quantity * price + if(isfinite(fee), fee, 0)) AS net_cost,
         sum(quantity * price) FILTER (quantity > 0) AS bought
  FROM (SELECT DISTINCT * FROM portfolio_trades WHERE price > 0 AND isfinite(price))
  GROUP BY ALL
), last_prices AS (
  SELECT id AS asset_id, arg_max(price, fetched_at) AS last_price FROM quotes GROUP BY id
)
SELECT portfolio_id, asset_id, net_quantity, net_cost, last_price,
       if(net_quantity = 0, -net_cost, net_quantity * last_price - net_cost) AS profit,
       profit / sum(bought) OVER (PARTITION BY portfolio_id) * 100 AS contribution_pct
FROM positions
LEFT JOIN last_prices USING (asset_id)
