-- uses: graded_responses, chosen_responses, landed_records
WITH sent AS (
  SELECT request_id, fetched_at, vs_currency, page,
         unnest(range(1, 1 + json_array_length(document)::BIGINT))::INTEGER AS item_index,
         unnest(json_extract(document, '$[*]')) ->> '$.id' AS id
  FROM graded_responses
  WHERE usable
), cleaned_records AS (
  SELECT request_id, item_index,
    CASE WHEN clean_rank >= 999 THEN 'unranked'
         WHEN clean_rank > 50 THEN 'outside_top_50'
         WHEN market_cap IS NULL THEN 'cap_missing'
         WHEN count(*) FILTER (in_mart) OVER of_fetch
              > count(DISTINCT id) FILTER (in_mart) OVER of_fetch THEN 'mart_blocked'
         ELSE 'published' END AS outcome,
    ('0x' || md5(coalesce(id, 'None') || coalesce(symbol, 'None'))[:15])::BIGINT AS record_hash,
    coalesce(array_to_string(list_filter(
      ['ath', 'atl', 'circulating_supply', 'current_price', 'high_24h', 'low_24h', 'market_cap',
       'market_cap_change_24h', 'market_cap_change_percentage_24h', 'market_cap_rank', 'max_supply',
       'price_change_24h', 'price_change_percentage_24h', 'total_supply', 'total_volume'],
      lambda attribute: NOT (
        regexp_full_match(json_extract_string(item, attribute),
          '[ \t\r\n]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\r\n]*')
        AND isfinite(TRY_CAST(json_extract_string(item, attribute) AS DOUBLE)))
    ), ','), '') AS lost_columns
  FROM landed_records
  WHERE vs_currency = 'usd'
  WINDOW of_fetch AS (PARTITION BY fetched_at)
)
SELECT request_id, item_index, fetched_at, vs_currency, page, id,
  CASE WHEN request_id NOT IN (SELECT request_id FROM chosen_responses) THEN 'superseded'
       WHEN request_id NOT IN (SELECT request_id FROM landed_records) THEN 'fetch_incomplete'
       ELSE coalesce(cleaned_records.outcome, 'other_currency') END AS outcome,
  record_hash, lost_columns
FROM sent
LEFT JOIN cleaned_records USING (request_id, item_index)
