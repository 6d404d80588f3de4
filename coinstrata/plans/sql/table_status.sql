-- uses: silver_refresh, analytics_mart, segment_analysis
SELECT 'staging' AS table_name, count(*) AS records, max(processed_at) AS last_updated
FROM silver_refresh
UNION ALL SELECT 'mart', count(*), max(processed_at) FROM analytics_mart
UNION ALL SELECT 'segments', count(*), max(analyzed_at) FROM segment_analysis
