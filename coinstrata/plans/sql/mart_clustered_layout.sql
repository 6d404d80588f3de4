-- uses: mart_history
SELECT lookup, fetched_at, id, market_cap_rank, market_dominance_pct, price_trend_category,
       liquidity_category
FROM (
  SELECT 'rank' AS lookup, * FROM mart_history WHERE market_cap_rank <= 5
  UNION ALL SELECT 'trend', * FROM mart_history WHERE price_trend_category = 'strong_gain'
  UNION ALL SELECT 'liquidity', * FROM mart_history WHERE liquidity_category = 'high_liquidity'
  UNION ALL SELECT 'dominance', * FROM mart_history WHERE market_dominance_pct > 10
)
