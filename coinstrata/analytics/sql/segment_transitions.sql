-- uses: dedup_quotes
WITH steps AS (
  SELECT id, strftime(fetched_at, '%Y-%m') AS snapshot_month, market_cap_category AS to_segment,
         lag(market_cap_category) OVER (PARTITION BY id ORDER BY fetched_at) AS from_segment
  FROM dedup_quotes
)
SELECT snapshot_month, from_segment, to_segment, count(*) AS transitions,
       count(DISTINCT id) AS assets,
       count(*) / sum(count(*)) OVER (PARTITION BY snapshot_month, from_segment) AS transition_share
FROM steps
WHERE from_segment IS NOT NULL
GROUP BY snapshot_month, from_segment, to_segment
