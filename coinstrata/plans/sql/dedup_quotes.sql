-- uses: cleaned
SELECT fetched_at, id, current_price, market_cap, total_volume, market_cap_rank, symbol, name,
       market_cap_category, count(*) OVER (PARTITION BY fetched_at, id) AS copies
FROM cleaned
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
  PARTITION BY fetched_at, id
  ORDER BY current_price DESC NULLS LAST, market_cap DESC NULLS LAST, total_volume DESC NULLS LAST,
           market_cap_rank DESC, symbol DESC NULLS LAST, name DESC NULLS LAST
) = 1
