-- Cleaned rows with their trend and liquidity bands, and whether they belong in the mart.
-- uses: cleaned
SELECT *,
  CASE WHEN price_change_percentage_24h > 10 THEN 'strong_gain'
       WHEN price_change_percentage_24h > 0 THEN 'moderate_gain'
       WHEN price_change_percentage_24h > -10 THEN 'moderate_loss'
       ELSE 'strong_loss' END AS price_trend_category,
  CASE WHEN volume_to_mcap_ratio > 0.5 THEN 'high_liquidity'
       WHEN volume_to_mcap_ratio > 0.1 THEN 'medium_liquidity'
       ELSE 'low_liquidity' END AS liquidity_category,
  market_cap_rank <= 50 AND market_cap IS NOT NULL AS in_mart
FROM cleaned
