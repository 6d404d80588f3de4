-- uses: parsed
WITH judged AS (
  SELECT fetched_at,
    abs(market_cap - current_price * circulating_supply) <= 0.01 * abs(market_cap)
      AS cap_is_price_times_supply,
    circulating_supply <= total_supply + 0.01 * abs(total_supply) AS circulating_within_total,
    total_supply <= max_supply + 0.01 * abs(max_supply) AS total_within_max,
    low_24h <= high_24h + 0.01 * abs(high_24h) AS low_within_high,
    current_price <= ath + 0.01 * abs(ath) AS price_within_all_time_high,
    atl <= current_price + 0.01 * abs(current_price) AS all_time_low_within_price
  FROM parsed
)
SELECT fetched_at, rule_name, count(holds) AS checked_rows,
       count(*) FILTER (NOT holds) AS violations, violations = 0 AS passed
FROM judged UNPIVOT INCLUDE NULLS (holds FOR rule_name IN (COLUMNS(* EXCLUDE (fetched_at))))
GROUP BY fetched_at, rule_name
