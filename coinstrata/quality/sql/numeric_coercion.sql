SELECT fetched_at, column_name,
       count(*) FILTER (text IS NULL) AS missing_values,
       count(value) AS parsed_values,
       count(*) FILTER (text IS NOT NULL AND value IS NULL) AS rejected_values,
       min(value) AS min_value, max(value) AS max_value
FROM (
  SELECT fetched_at, column_name, text,
    CASE WHEN regexp_full_match(text,
        '[ \t\r\n]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r\n]*')
      AND isfinite(TRY_CAST(text AS DOUBLE))
    THEN TRY_CAST(text AS DOUBLE) END AS value
  FROM market_snapshots UNPIVOT INCLUDE NULLS (text FOR column_name IN (
    current_price, market_cap, market_cap_rank, total_volume, high_24h, low_24h,
    price_change_24h, price_change_percentage_24h, market_cap_change_24h,
    market_cap_change_percentage_24h, circulating_supply, total_supply, max_supply, ath, atl
  ))
)
GROUP BY ALL
