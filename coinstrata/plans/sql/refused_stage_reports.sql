SELECT report_id, reported_at, stage, status, reason, count(*) AS deliveries
FROM (
  SELECT *,
    CASE WHEN stage IS NULL THEN 'missing_stage'
         WHEN status IS NULL THEN 'missing_status'
         WHEN length(stage) > 50 THEN 'stage_too_long'
         WHEN length(status) > 20 THEN 'status_too_long'
         WHEN abs(round(duration_seconds, 2)) >= 100000000 THEN 'duration_too_large'
         WHEN NOT json_valid(metadata) THEN 'malformed_metadata' END AS reason
  FROM stage_reports
)
WHERE reason IS NOT NULL
GROUP BY ALL
