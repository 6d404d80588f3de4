-- uses: silver_transform
SELECT * EXCLUDE (times) REPLACE (
  if(length(id) <= 100, id, NULL) AS id,
  if(length(symbol) <= 20, symbol, NULL) AS symbol,
  if(length(name) <= 255, name, NULL) AS name,
  TRY_CAST(current_price::VARCHAR AS DECIMAL(20, 8)) AS current_price,
  TRY_CAST(market_cap::VARCHAR AS DECIMAL(30, 2)) AS market_cap,
  TRY_CAST(total_volume::VARCHAR AS DECIMAL(30, 2)) AS total_volume,
  TRY_CAST(high_24h::VARCHAR AS DECIMAL(20, 8)) AS high_24h,
  TRY_CAST(low_24h::VARCHAR AS DECIMAL(20, 8)) AS low_24h,
  TRY_CAST(price_change_24h::VARCHAR AS DECIMAL(20, 8)) AS price_change_24h,
  TRY_CAST(price_change_percentage_24h::VARCHAR AS DECIMAL(10, 4)) AS price_change_percentage_24h,
  TRY_CAST(market_cap_change_24h::VARCHAR AS DECIMAL(30, 2)) AS market_cap_change_24h,
  TRY_CAST(market_cap_change_percentage_24h::VARCHAR AS DECIMAL(10, 4))
    AS market_cap_change_percentage_24h,
  TRY_CAST(circulating_supply::VARCHAR AS DECIMAL(30, 2)) AS circulating_supply,
  TRY_CAST(total_supply::VARCHAR AS DECIMAL(30, 2)) AS total_supply,
  TRY_CAST(max_supply::VARCHAR AS DECIMAL(30, 2)) AS max_supply,
  TRY_CAST(ath::VARCHAR AS DECIMAL(20, 8)) AS ath,
  TRY_CAST(ath_change_percentage::VARCHAR AS DECIMAL(10, 4)) AS ath_change_percentage,
  TRY_CAST(atl::VARCHAR AS DECIMAL(20, 8)) AS atl,
  TRY_CAST(atl_change_percentage::VARCHAR AS DECIMAL(10, 4)) AS atl_change_percentage,
  TRY_CAST(price_volatility_24h::VARCHAR AS DECIMAL(10, 4)) AS price_volatility_24h,
  TRY_CAST(distance_from_ath_pct::VARCHAR AS DECIMAL(10, 4)) AS distance_from_ath_pct,
  TRY_CAST(volume_to_mcap_ratio::VARCHAR AS DECIMAL(10, 6)) AS volume_to_mcap_ratio,
  times[1] AS ath_date,
  times[2] AS atl_date,
  times[3] AS last_updated
)
FROM (
  SELECT *,
    list_transform(
      [ath_date, atl_date, last_updated],
      lambda text: CASE WHEN NOT starts_with(text, '0000') AND regexp_full_match(text,
          '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z')
        THEN TRY_CAST(text AS TIMESTAMP) END
    ) AS times
  FROM silver_transform
)
