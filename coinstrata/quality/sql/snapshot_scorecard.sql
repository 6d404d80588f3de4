-- uses: check_primary_key, check_rank_valid, check_type_bounds, numeric_coercion
-- uses: check_freshness, check_price_range, check_field_consistency
WITH newest AS (
  SELECT max(fetched_at) AS fetched_at FROM market_snapshots
), counted (check_name, severity, found) AS (
  SELECT 'check_primary_key', 'error', count(*)
  FROM check_primary_key NATURAL JOIN newest WHERE table_name = 'staging'
  UNION ALL
  SELECT 'check_not_null', 'error', 2 * count(*) - count(symbol) - count(name)
  FROM market_snapshots NATURAL JOIN newest
  UNION ALL
  SELECT 'check_rank_valid', 'error', count(*) FROM check_rank_valid NATURAL JOIN newest
  UNION ALL
  SELECT 'check_type_bounds', 'error', count(*) FROM check_type_bounds NATURAL JOIN newest
  UNION ALL
  SELECT 'numeric_coercion', 'warning', sum(rejected_values)
  FROM numeric_coercion NATURAL JOIN newest
  UNION ALL
  SELECT 'check_freshness', 'warning', sum(stale_rows + future_rows + unknown_rows)
  FROM check_freshness NATURAL JOIN newest
  UNION ALL
  SELECT 'check_price_range', 'warning', count(*) FROM check_price_range NATURAL JOIN newest
  UNION ALL
  SELECT 'check_field_consistency', 'warning', sum(violations)
  FROM check_field_consistency NATURAL JOIN newest
)
SELECT check_name, severity, coalesce(found, 0)::BIGINT AS findings, findings = 0 AS passed
FROM counted
