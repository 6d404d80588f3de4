-- uses: daily_asset_bars
WITH days AS (
  SELECT today.market_date, count(*) AS members,
         sum(before.close_market_cap * (today.close_price / before.close_price - 1))
           / sum(before.close_market_cap) AS index_return
  FROM daily_asset_bars today
  JOIN daily_asset_bars before
    ON before.id = today.id AND before.market_date = today.market_date - 1
  WHERE before.close_rank <= 50 AND before.close_market_cap > 0
  GROUP BY ALL
)
SELECT *, 1000 * product(1 + index_return) OVER (ORDER BY market_date) AS index_level FROM days
