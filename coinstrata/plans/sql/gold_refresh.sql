-- uses: mart_history, newest_fetch, segment_analysis, market_summary_view
WITH mart AS (
  SELECT count(*) = count(DISTINCT id) AS published, count(*) AS records
  FROM mart_history SEMI JOIN newest_fetch USING (fetched_at)
), segments AS (
  SELECT count(*) AS segments_count, coalesce(sum(crypto_count), 0)::BIGINT AS total_records
  FROM segment_analysis
)
SELECT published, if(published, records, NULL) AS records_in_mart, segments.*, market_summary_view.*
FROM mart
LEFT JOIN segments ON published
LEFT JOIN market_summary_view ON published
