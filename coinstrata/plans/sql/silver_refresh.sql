-- uses: silver_transform, newest_fetch
SELECT * EXCLUDE (fetched_at) FROM silver_transform SEMI JOIN newest_fetch USING (fetched_at)
