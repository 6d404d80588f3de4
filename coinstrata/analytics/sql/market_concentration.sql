-- uses: dedup_quotes
WITH shares AS (
  SELECT fetched_at, sum(market_cap) OVER (PARTITION BY fetched_at) AS total,
         market_cap / total AS share, row_number() OVER largest_first AS place,
         sum(market_cap) OVER largest_first / total AS share_so_far
  FROM dedup_quotes
  WHERE market_cap > 0
  WINDOW largest_first AS (PARTITION BY fetched_at ORDER BY market_cap DESC, id)
)
SELECT fetched_at, count(*) AS assets, 100 * max(share) AS largest_pct,
       100 * sum(share) FILTER (place <= 10) AS ten_largest_pct,
       100 * sum(share) FILTER (place <= 50) AS fifty_largest_pct,
       10000 * sum(share * share) AS hhi,
       min(place) FILTER (share_so_far >= 0.9) AS assets_for_90_pct
FROM shares
GROUP BY fetched_at
