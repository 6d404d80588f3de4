-- uses: mart_history
WITH shown AS (
  SELECT fetched_at, market_cap_rank, id, symbol, name,
    coalesce(TRY_CAST(market_dominance_pct::VARCHAR AS DECIMAL(38, 2))::DOUBLE,
             market_dominance_pct) AS dominance,
    price_trend_category
  FROM mart_history
)
SELECT fetched_at,
  (row_number() OVER (
    PARTITION BY fetched_at
    ORDER BY market_cap_rank, id, symbol, name, dominance, price_trend_category
  ))::INTEGER AS list_position,
  * EXCLUDE (fetched_at)
FROM shown
QUALIFY list_position <= 10
