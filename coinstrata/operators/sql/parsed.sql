-- The raw history with its numeric text turned into numbers. raw_rank keeps the rank's text.
SELECT * EXCLUDE (number) REPLACE (
  number[1] AS current_price,
  number[2] AS market_cap,
  number[3] AS market_cap_rank,
  number[4] AS total_volume,
  number[5] AS high_24h,
  number[6] AS low_24h,
  number[7] AS price_change_24h,
  number[8] AS price_change_percentage_24h,
  number[9] AS market_cap_change_24h,
  number[10] AS market_cap_change_percentage_24h,
  number[11] AS circulating_supply,
  number[12] AS total_supply,
  number[13] AS max_supply,
  number[14] AS ath,
  number[15] AS atl
)
FROM (
  SELECT *, market_cap_rank AS raw_rank,
    list_transform(
      [current_price, market_cap, market_cap_rank, total_volume, high_24h, low_24h,
       price_change_24h, price_change_percentage_24h, market_cap_change_24h,
       market_cap_change_percentage_24h, circulating_supply, total_supply, max_supply, ath, atl],
      lambda text: CASE WHEN regexp_full_match(text,
            '[ \t\r\n]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r\n]*')
          AND isfinite(TRY_CAST(text AS DOUBLE))
        THEN TRY_CAST(text AS DOUBLE) END
    ) AS number
  FROM market_snapshots
)
