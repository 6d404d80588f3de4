-- uses: conform_declared_types
SELECT fetched_at,
       count(*) FILTER (age BETWEEN 0 AND 3600) AS fresh_rows,
       count(*) FILTER (age > 3600) AS stale_rows,
       count(*) FILTER (age < 0) AS future_rows,
       count(*) FILTER (age IS NULL) AS unknown_rows,
       max(age) AS max_age_seconds,
       fresh_rows = count(*) AS passed
FROM (
  SELECT fetched_at, (epoch_us(fetched_at) - epoch_us(last_updated)) / 1e6 AS age
  FROM conform_declared_types
)
GROUP BY fetched_at
