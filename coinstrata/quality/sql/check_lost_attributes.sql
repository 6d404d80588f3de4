-- uses: parsed
WITH counts AS (
  SELECT fetched_at, column_name, count(*) AS records, count(*) FILTER (value <> 0) AS filled_values
  FROM parsed UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    current_price, market_cap, market_cap_rank, total_volume, high_24h, low_24h,
    price_change_24h, price_change_percentage_24h, market_cap_change_24h,
    market_cap_change_percentage_24h, circulating_supply, total_supply, max_supply, ath, atl
  ))
  GROUP BY ALL
)
SELECT *, sum(filled_values) OVER history / sum(records) OVER history AS usual_share
FROM counts
WINDOW history AS (PARTITION BY column_name)
QUALIFY filled_values < 0.25 * usual_share * records
