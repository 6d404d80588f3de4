-- uses: refused_stage_reports
SELECT *, NULL::BIGINT AS report_id FROM run_log
UNION ALL
SELECT (SELECT coalesce(max(run_id), 0) FROM run_log) + row_number() OVER (ORDER BY report_id),
       coalesce(reported_at, TIMESTAMP '2025-03-06 09:30:00'), stage, status, records_processed,
       round(duration_seconds, 2)::DECIMAL(10, 2), error_message, metadata, report_id
FROM (SELECT DISTINCT * FROM stage_reports)
ANTI JOIN refused_stage_reports USING (report_id)
