SELECT run_timestamp::DATE AS run_date, stage, count(*) AS entries,
       count(*) FILTER (succeeded) AS successes,
       count(*) FILTER (lower(status) = 'failed') AS failures,
       failures / nullif(successes + failures, 0) AS failure_rate,
       (sum(records_processed) FILTER (succeeded))::BIGINT AS total_records,
       median(duration_seconds::DOUBLE) FILTER (succeeded) AS median_seconds,
       max(duration_seconds) FILTER (succeeded) AS max_seconds,
       CASE WHEN sum(duration_seconds) FILTER (timed) > 0
            THEN sum(records_processed) FILTER (timed) / sum(duration_seconds) FILTER (timed)
       END::DOUBLE AS records_per_second
FROM (
  SELECT *, lower(status) = 'success' AS succeeded,
         succeeded AND records_processed IS NOT NULL AND duration_seconds IS NOT NULL AS timed
  FROM run_log
)
GROUP BY run_date, stage
