-- uses: page_records, quotes
WITH listed AS (
  SELECT fetched_at, vs_currency, id, max(current_price) AS foreign_price
  FROM page_records
  WHERE vs_currency <> 'usd' AND current_price > 0
  GROUP BY ALL
), paired AS MATERIALIZED (
  SELECT listed.*, quote.fetched_at AS quote_at, quote.price
  FROM listed
  ASOF JOIN quotes quote ON quote.id = listed.id AND listed.fetched_at >= quote.fetched_at
)
SELECT fetched_at, vs_currency, count(*) AS assets, median(price / foreign_price) AS base_per_unit
FROM paired
WHERE fetched_at <= quote_at + INTERVAL 24 HOURS
GROUP BY ALL
