-- uses: valid_ticks
WITH last_prices AS (
  SELECT asset_id, date_trunc('minute', traded_at) AS minute_start, venue,
         last(price ORDER BY traded_at, tick_id) AS price
  FROM valid_ticks GROUP BY ALL
)
SELECT asset_id, minute_start, count(*) AS venues,
       first(venue ORDER BY price, venue) AS buy_venue, min(price) AS buy_price,
       first(venue ORDER BY price DESC, venue) AS sell_venue, max(price) AS sell_price,
       (sell_price - buy_price) / buy_price * 100 AS spread_pct
FROM last_prices
GROUP BY asset_id, minute_start
HAVING venues > 1
