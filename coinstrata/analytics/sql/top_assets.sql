-- uses: cleaned
WITH shown AS (
  SELECT fetched_at, market_cap_rank, id, symbol, name, current_price, market_cap_category,
    coalesce(TRY_CAST(price_volatility_24h::VARCHAR AS DECIMAL(38, 2))::DOUBLE,
             price_volatility_24h) AS volatility,
    coalesce(TRY_CAST(volume_to_mcap_ratio::VARCHAR AS DECIMAL(38, 4))::DOUBLE,
             volume_to_mcap_ratio) AS liquidity
  FROM cleaned
)
SELECT fetched_at,
  (row_number() OVER (
    PARTITION BY fetched_at
    ORDER BY market_cap_rank, id, symbol, name, current_price, volatility, liquidity
  ))::INTEGER AS list_position,
  * EXCLUDE (fetched_at)
FROM shown
QUALIFY list_position <= 5
