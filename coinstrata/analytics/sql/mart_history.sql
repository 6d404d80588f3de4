-- uses: banded
SELECT fetched_at, id, symbol, name, current_price, market_cap, market_cap_rank,
       market_dominance_pct, total_volume, price_change_percentage_24h, price_trend_category,
       market_cap_category, price_volatility_24h, distance_from_ath_pct, volume_to_mcap_ratio,
       liquidity_category, circulating_supply, max_supply, ath, ath_date, last_updated,
       processed_at
FROM (
  SELECT *, market_cap / nullif(sum(market_cap) OVER (PARTITION BY fetched_at), 0) * 100
    AS market_dominance_pct
  FROM banded
)
WHERE in_mart
