SELECT stage,
       regexp_replace(regexp_replace(error_message, '\n[ \t].*', '', 'g'), '[0-9]+', '#', 'g')
         AS cause,
       count(*) AS failures,
       min(run_timestamp) AS first_failed_at, max(run_timestamp) AS last_failed_at,
       max(run_id) AS example_run_id
FROM run_log
WHERE lower(status) = 'failed'
GROUP BY ALL
