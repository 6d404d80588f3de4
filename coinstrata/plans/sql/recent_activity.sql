SELECT (row_number() OVER (ORDER BY run_timestamp DESC, run_id DESC))::INTEGER AS list_position,
       * EXCLUDE (metadata)
FROM run_log
QUALIFY list_position <= 100
