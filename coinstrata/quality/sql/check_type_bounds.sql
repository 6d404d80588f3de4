-- uses: cleaned
SELECT fetched_at, id, 'id' AS column_name, 'VARCHAR(100)' AS declared_type
FROM cleaned WHERE length(id) > 100
UNION ALL
SELECT fetched_at, id, 'symbol' AS column_name, 'VARCHAR(20)' AS declared_type
FROM cleaned WHERE length(symbol) > 20
UNION ALL
SELECT fetched_at, id, 'name' AS column_name, 'VARCHAR(255)' AS declared_type
FROM cleaned WHERE length(name) > 255
UNION ALL
SELECT fetched_at, id, column_name, 'NUMERIC(20,8)'
FROM cleaned UNPIVOT (value FOR column_name IN (
  current_price, high_24h, low_24h, price_change_24h, ath, atl
))
WHERE TRY_CAST(value::VARCHAR AS DECIMAL(20, 8)) IS NULL
UNION ALL
SELECT fetched_at, id, column_name, 'NUMERIC(30,2)'
FROM cleaned UNPIVOT (value FOR column_name IN (
  market_cap, total_volume, market_cap_change_24h, circulating_supply, total_supply, max_supply
))
WHERE TRY_CAST(value::VARCHAR AS DECIMAL(30, 2)) IS NULL
UNION ALL
SELECT fetched_at, id, column_name, 'NUMERIC(10,4)'
FROM cleaned UNPIVOT (value FOR column_name IN (
  price_change_percentage_24h, market_cap_change_percentage_24h, ath_change_percentage,
  atl_change_percentage, price_volatility_24h, distance_from_ath_pct
))
WHERE TRY_CAST(value::VARCHAR AS DECIMAL(10, 4)) IS NULL
UNION ALL
SELECT fetched_at, id, column_name, 'NUMERIC(10,6)'
FROM cleaned UNPIVOT (value FOR column_name IN (
  volume_to_mcap_ratio
))
WHERE TRY_CAST(value::VARCHAR AS DECIMAL(10, 6)) IS NULL
