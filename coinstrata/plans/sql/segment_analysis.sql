-- uses: segment_history, newest_fetch
SELECT * EXCLUDE (fetched_at, segment_order), TIMESTAMP '2025-03-06 09:30:00' AS analyzed_at
FROM segment_history
SEMI JOIN newest_fetch USING (fetched_at)
