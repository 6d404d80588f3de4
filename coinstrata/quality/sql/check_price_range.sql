-- uses: parsed
SELECT fetched_at, id, current_price, low_24h, high_24h, min_price, max_price,
  CASE WHEN current_price IS NULL THEN 'missing'
       WHEN current_price <= 0 THEN 'not_positive'
       WHEN current_price < min_price AND NOT isnan(min_price) THEN 'below_bound'
       WHEN current_price > max_price THEN 'above_bound'
       WHEN current_price < low_24h OR current_price > high_24h THEN 'outside_24h_range'
  END AS problem
FROM parsed
LEFT JOIN tracked_assets ON asset_id = id
WHERE problem IS NOT NULL
