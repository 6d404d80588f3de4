-- uses: mart_history, segment_history, summary_history
WITH marts AS (
  SELECT fetched_at, count(*) AS records, sum(market_dominance_pct) AS mart_dominance_pct
  FROM mart_history GROUP BY fetched_at
), segments AS (
  SELECT fetched_at, count(*) AS listed, count(*) FILTER (segment_sentiment = 'bullish') AS bullish
  FROM segment_history GROUP BY fetched_at
)
SELECT summary_history.*, coalesce(records, 0) AS records_in_mart, mart_dominance_pct,
       coalesce(listed, 0) AS segments_count, coalesce(bullish, 0) AS bullish_segments
FROM summary_history
LEFT JOIN marts USING (fetched_at)
LEFT JOIN segments USING (fetched_at)
