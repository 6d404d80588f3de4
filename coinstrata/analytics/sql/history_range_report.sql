-- uses: banded
WITH shared AS (
  SELECT *, market_cap / nullif(sum(market_cap) OVER (PARTITION BY fetched_at), 0) * 100 AS dominance,
         max(fetched_at) OVER ()::DATE - fetched_at::DATE < 7 AS is_recent
  FROM banded
), labelled AS (
  SELECT *, unnest(['all', strftime(fetched_at, '%Y-%m'), if(is_recent, 'last_7_days', NULL)])
              AS range_label
  FROM shared
), counted AS (
  SELECT *, count(*) OVER (PARTITION BY range_label, id, market_cap_category) AS in_category
  FROM labelled
  WHERE range_label IS NOT NULL AND id IS NOT NULL
), figures AS (
  SELECT range_label, id, count(*) AS records, count(*) FILTER (in_mart) AS mart_records,
         avg(dominance) FILTER (in_mart) AS avg_dominance_pct,
         avg(price_volatility_24h) AS avg_volatility,
         avg(volume_to_mcap_ratio) AS avg_liquidity_ratio,
         first(market_cap_category ORDER BY in_category DESC, market_cap_category) AS usual_category,
         first(current_price ORDER BY fetched_at, current_price DESC) FILTER (current_price > 0)
           AS first_price,
         last(current_price ORDER BY fetched_at, current_price) FILTER (current_price > 0)
           AS last_price
  FROM counted
  GROUP BY ALL
)
SELECT * EXCLUDE (first_price, last_price),
       (last_price - first_price) / first_price * 100 AS price_change_pct
FROM figures
