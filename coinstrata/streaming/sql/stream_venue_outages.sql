-- Within one backlog no tick is late. Silence is measured between whole minutes.
-- uses: timely_ticks
WITH minutes AS (
  SELECT venue, date_trunc('minute', traded_at) AS minute_start,
         min(traded_at) AS first_at, max(traded_at) AS last_at
  FROM timely_ticks GROUP BY ALL
), marked AS (
  SELECT *, minute_start > lag(minute_start) OVER by_venue + INTERVAL 1 HOUR AS resumes
  FROM minutes
  WINDOW by_venue AS (PARTITION BY venue ORDER BY minute_start)
), numbered AS (
  SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY venue ORDER BY minute_start) AS session
  FROM marked
)
SELECT venue, min(first_at) AS active_since, max(last_at) AS silent_since,
       count(*) AS active_minutes
FROM numbered
GROUP BY venue, session
HAVING max(minute_start) + INTERVAL 61 MINUTES
       <= (SELECT max(traded_at) FROM timely_ticks) - INTERVAL 10 MINUTES
