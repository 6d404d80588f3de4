-- uses: cleaned
SELECT fetched_at, id, symbol, name, image, current_price, market_cap, market_cap_rank,
       total_volume, high_24h, low_24h, price_change_24h, price_change_percentage_24h,
       market_cap_change_24h, market_cap_change_percentage_24h, circulating_supply,
       total_supply, max_supply, ath, ath_change_percentage, ath_date, atl,
       atl_change_percentage, atl_date, last_updated, market_cap_category, price_volatility_24h,
       distance_from_ath_pct, volume_to_mcap_ratio, processed_at, record_hash
FROM cleaned
