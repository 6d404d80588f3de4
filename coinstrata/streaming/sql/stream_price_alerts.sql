-- uses: valid_ticks
SELECT rule_id, user_id, asset_id, threshold, traded_at AS triggered_at, tick_id, venue, price
FROM alert_rules
JOIN valid_ticks USING (asset_id)
WHERE traded_at >= created_at AND (expires_at IS NULL OR traded_at < expires_at)
  AND isfinite(threshold)
  AND CASE lower(direction) WHEN 'above' THEN price >= threshold
                            WHEN 'below' THEN price <= threshold END
QUALIFY row_number() OVER (PARTITION BY rule_id ORDER BY traded_at, tick_id) = 1
