WITH outcomes AS (
  SELECT *, count(*) FILTER (lower(status) = 'success') OVER in_order AS successes_before,
         lead(run_timestamp) OVER in_order AS next_at
  FROM run_log
  WHERE lower(status) IN ('success', 'failed')
  WINDOW in_order AS (PARTITION BY stage ORDER BY run_timestamp, run_id)
)
SELECT first(run_id ORDER BY run_timestamp, run_id) AS first_run_id, stage,
       min(run_timestamp) AS started_at, max(run_timestamp) AS last_failed_at, count(*) AS failures,
       first(error_message ORDER BY run_timestamp, run_id) AS first_error,
       last(next_at ORDER BY run_timestamp, run_id) AS recovered_at,
       (epoch_us(recovered_at) - epoch_us(started_at)) / 1e6 AS recovery_seconds
FROM outcomes
WHERE lower(status) = 'failed'
GROUP BY stage, successes_before
