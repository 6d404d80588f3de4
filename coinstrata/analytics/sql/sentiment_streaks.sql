-- uses: segment_history
WITH islands AS (
  SELECT *, fetched_at = max(fetched_at) OVER (PARTITION BY segment) AS is_last,
         row_number() OVER (PARTITION BY segment ORDER BY fetched_at)
       - row_number() OVER (PARTITION BY segment, segment_sentiment ORDER BY fetched_at) AS island
  FROM segment_history
)
SELECT segment, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, segment_sentiment,
       count(*) AS snapshots, bool_or(is_last) AS is_current
FROM islands
GROUP BY segment, segment_sentiment, island
