-- uses: parsed
WITH highs AS (
  SELECT id, fetched_at, max(current_price) AS price, max(greatest(current_price, ath)) AS high
  FROM parsed WHERE id IS NOT NULL GROUP BY ALL
)
SELECT id, fetched_at, price,
       max(high) FILTER (high > 0) OVER (
         PARTITION BY id ORDER BY fetched_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS previous_high,
       (price - previous_high) / previous_high * 100 AS breakout_pct
FROM highs
QUALIFY price > previous_high
