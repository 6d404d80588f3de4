-- Pairs every purchase with every sale whose units overlap in their sides' running totals.
WITH lots AS (
  SELECT *, sum(abs(quantity)) OVER one_side AS upto, upto - abs(quantity) AS beyond
  FROM (SELECT DISTINCT * FROM portfolio_trades)
  WHERE price > 0 AND isfinite(price) AND quantity <> 0
  WINDOW one_side AS (
    PARTITION BY portfolio_id, asset_id, sign(quantity) ORDER BY traded_at, trade_id
  )
), pairs AS (
  SELECT bought.trade_id AS purchase, sold.trade_id AS sale,
         least(bought.upto, sold.upto) - greatest(bought.beyond, sold.beyond) AS units,
         units::DOUBLE * (sold.price - bought.price) AS gain
  FROM lots bought
  JOIN lots sold USING (portfolio_id, asset_id)
  WHERE bought.quantity > 0 AND sold.quantity < 0 AND units > 0
), closings AS (
  SELECT unnest([purchase, sale]) AS trade_id, units, gain FROM pairs
), settled AS (
  SELECT portfolio_id, asset_id, quantity, price,
         coalesce(sum(units), 0) AS closed, coalesce(sum(gain), 0) AS gain
  FROM lots LEFT JOIN closings USING (trade_id)
  GROUP BY trade_id, portfolio_id, asset_id, quantity, price
)
SELECT portfolio_id, asset_id,
       sum(if(quantity > 0, closed, 0)) AS closed_quantity,
       sum(if(quantity > 0, gain, 0)) AS realized_gain,
       sum(quantity) AS open_quantity,
       sum(sign(quantity) * (abs(quantity) - closed)::DOUBLE * price) AS open_cost
FROM settled
GROUP BY ALL
