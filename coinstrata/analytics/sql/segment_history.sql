-- Means are rounded as decimal text, so that a half goes away from zero.
-- uses: cleaned
WITH means AS (
  SELECT fetched_at, market_cap_category AS segment, count(*) AS assets, sum(market_cap) AS cap,
         sum(total_volume) AS volume, avg(current_price) AS price,
         avg(price_change_percentage_24h) AS move, avg(price_volatility_24h) AS swing,
         avg(volume_to_mcap_ratio) AS ratio, list(market_cap_rank) AS ranks
  FROM cleaned
  WHERE market_cap_rank < 999
  GROUP BY ALL
)
SELECT fetched_at, segment, assets AS crypto_count, cap AS total_market_cap,
  coalesce(TRY_CAST(price::VARCHAR AS DECIMAL(38, 8))::DOUBLE, price) AS avg_price,
  coalesce(TRY_CAST(move::VARCHAR AS DECIMAL(38, 2))::DOUBLE, move) AS avg_price_change_24h,
  coalesce(TRY_CAST(swing::VARCHAR AS DECIMAL(38, 2))::DOUBLE, swing) AS avg_volatility,
  coalesce(TRY_CAST(ratio::VARCHAR AS DECIMAL(38, 4))::DOUBLE, ratio) AS avg_liquidity_ratio,
  volume AS total_volume, list_min(ranks) AS best_rank, list_max(ranks) AS worst_rank,
  ['bearish', 'neutral', 'bullish'][2 + coalesce(sign(move), 0)] AS segment_sentiment,
  list_position(['large_cap', 'mid_cap', 'small_cap'], segment) AS segment_order
FROM means
