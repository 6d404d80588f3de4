WITH span AS (
  SELECT min(fetched_at) AS first_at, max(fetched_at) AS last_at FROM market_snapshots
), days AS (
  SELECT *, unnest(generate_series(first_at::DATE, last_at::DATE, INTERVAL 1 DAY)) AS midnight
  FROM span
), slots AS (
  SELECT *, midnight + to_hours(unnest([0, 6, 9, 12, 18])) AS scheduled_at,
         midnight + to_hours(unnest([6, 9, 12, 18, 24])) AS ends_at
  FROM days
)
SELECT scheduled_at, count(DISTINCT fetched_at) AS snapshots, count(fetched_at) AS records,
       count(fetched_at) = 0 AS missed,
       (epoch_us(min(fetched_at)) - epoch_us(scheduled_at)) / 1e6 AS delay_seconds
FROM slots
LEFT JOIN market_snapshots ON fetched_at >= scheduled_at AND fetched_at < ends_at
WHERE ends_at > first_at AND scheduled_at <= last_at
GROUP BY scheduled_at
