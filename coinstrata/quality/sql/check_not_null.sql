-- uses: cleaned
SELECT table_name, column_name, row_count, row_count - filled AS null_count,
       row_count = filled AS passed
FROM (
  SELECT 'staging' AS table_name, count(*) AS row_count,
         unnest(['symbol', 'name', 'processed_at']) AS column_name,
         unnest([count(symbol), count(name), count(processed_at)]) AS filled
  FROM cleaned
  UNION ALL
  SELECT 'run_log', count(*), unnest(['run_timestamp', 'stage', 'status']),
         unnest([count(run_timestamp), count(stage), count(status)])
  FROM run_log
  UNION ALL
  SELECT 'stage_reports', count(*), unnest(['stage', 'status']),
         unnest([count(stage), count(status)])
  FROM stage_reports
)
