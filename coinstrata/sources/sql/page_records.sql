-- The records of the chosen responses, with their numbers parsed.
-- uses: chosen_responses
WITH items AS (
  SELECT request_id, fetched_at, vs_currency, page,
         unnest(range(1, 1 + json_array_length(document)::BIGINT))::INTEGER AS item_index,
         unnest(json_extract(document, '$[*]')) AS item
  FROM chosen_responses
  WHERE usable
), numbered AS (
  SELECT *,
    list_transform(
      json_extract_string(item, [
        '$.current_price', '$.market_cap', '$.market_cap_rank', '$.total_volume', '$.high_24h',
        '$.low_24h', '$.price_change_percentage_24h', '$.price_change_percentage_7d',
        '$.price_change_percentage_30d', '$.circulating_supply', '$.max_supply', '$.ath',
        '$.roi.times'
      ]),
      lambda text: CASE WHEN regexp_full_match(text,
            '[ \t\r\n]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r\n]*')
          AND isfinite(TRY_CAST(text AS DOUBLE))
        THEN TRY_CAST(text AS DOUBLE) END
    ) AS number
  FROM items
)
SELECT * EXCLUDE (number),
  item ->> '$.id' AS id,
  item ->> '$.symbol' AS symbol,
  item ->> '$.name' AS name,
  item ->> '$.ath_date' AS ath_date,
  item ->> '$.last_updated' AS last_updated,
  number[1] AS current_price,
  number[2] AS market_cap,
  number[3] AS market_cap_rank,
  number[4] AS total_volume,
  number[5] AS high_24h,
  number[6] AS low_24h,
  number[7] AS price_change_percentage_24h,
  number[8] AS price_change_percentage_7d,
  number[9] AS price_change_percentage_30d,
  number[10] AS circulating_supply,
  number[11] AS max_supply,
  number[12] AS ath,
  number[13] AS roi_times
FROM numbered
