-- uses: landed_records
WITH staging AS (
  SELECT * REPLACE (clean_rank AS market_cap_rank, coalesce(max_supply, 0) AS max_supply),
    market_cap / nullif(sum(market_cap) OVER (), 0) * 100 AS market_dominance_pct,
    if(current_price > 0, (high_24h - low_24h) / current_price * 100, 0) AS price_volatility_24h,
    if(ath > 0, (current_price - ath) / ath * 100, 0) AS distance_from_ath_pct,
    if(market_cap > 0, total_volume / market_cap, 0) AS volume_to_mcap_ratio
  FROM landed_records
  WHERE vs_currency = 'usd'
    AND fetched_at = (SELECT max(fetched_at) FROM landed_records WHERE vs_currency = 'usd')
), mart AS (
  SELECT
    * REPLACE (
      upper(symbol) AS symbol,
      regexp_replace(name, '^[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+$', '', 'g')
        AS name
    ),
    if(market_cap_rank > 10, 'mid_cap', 'large_cap') AS market_cap_category,
    CASE WHEN price_change_percentage_24h > 10 THEN 'strong_gain'
         WHEN price_change_percentage_24h > 0 THEN 'moderate_gain'
         WHEN price_change_percentage_24h > -10 THEN 'moderate_loss'
         ELSE 'strong_loss' END AS price_trend_category,
    CASE WHEN volume_to_mcap_ratio > 0.5 THEN 'high_liquidity'
         WHEN volume_to_mcap_ratio > 0.1 THEN 'medium_liquidity'
         ELSE 'low_liquidity' END AS liquidity_category,
    TIMESTAMP '2025-03-06 09:30:00' AS processed_at
  FROM staging
  WHERE in_mart
)
SELECT fetched_at, id, symbol, name, current_price, market_cap, market_cap_rank,
       market_dominance_pct, total_volume, price_change_percentage_24h, price_trend_category,
       market_cap_category, price_volatility_24h, distance_from_ath_pct, volume_to_mcap_ratio,
       liquidity_category, circulating_supply, max_supply, ath, ath_date, last_updated,
       processed_at
FROM mart
WHERE (SELECT count(*) = count(DISTINCT id) FROM mart)
