-- uses: mart_history, newest_fetch
WITH mart AS (
  SELECT * EXCLUDE (fetched_at) FROM mart_history SEMI JOIN newest_fetch USING (fetched_at)
)
SELECT * FROM mart WHERE (SELECT count(*) = count(DISTINCT id) FROM mart)
