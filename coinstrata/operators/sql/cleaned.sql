-- Every raw row, cleaned, with the derived staging columns.
-- uses: parsed
WITH filled AS (
  SELECT * REPLACE (
    coalesce(total_supply, 0) AS total_supply,
    coalesce(max_supply, 0) AS max_supply,
    coalesce(CASE WHEN market_cap_rank = floor(market_cap_rank)
                  THEN TRY_CAST(market_cap_rank AS INTEGER) END, 999) AS market_cap_rank
  )
  FROM parsed
)
SELECT
  * REPLACE (
    upper(symbol) AS symbol,
    regexp_replace(name, '^[\p{Z}\t-\r\x1c-\x1f\x85]+|[\p{Z}\t-\r\x1c-\x1f\x85]+$', '', 'g') AS name
  ),
  CASE WHEN market_cap_rank >= 999 THEN 'unranked'
       WHEN market_cap_rank > 50 THEN 'small_cap'
       WHEN market_cap_rank > 10 THEN 'mid_cap'
       ELSE 'large_cap' END AS market_cap_category,
  if(current_price > 0, (high_24h - low_24h) / current_price * 100, 0) AS price_volatility_24h,
  if(ath > 0, (current_price - ath) / ath * 100, 0) AS distance_from_ath_pct,
  if(market_cap > 0, total_volume / market_cap, 0) AS volume_to_mcap_ratio,
  TIMESTAMP '2025-03-06 09:30:00' AS processed_at,
  ('0x' || md5(coalesce(id, 'None') || coalesce(filled.symbol, 'None'))[:15])::BIGINT AS record_hash
FROM filled
