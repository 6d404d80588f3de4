-- uses: graded_responses
WITH tried AS (
  SELECT *, bool_or(usable) OVER (PARTITION BY fetched_at, vs_currency, page) AS recovered
  FROM graded_responses
)
SELECT request_id, fetched_at, vs_currency, page, http_status,
       if(http_status IS NULL, 'timeout', if(http_status = 200, 'bad_body', 'http_error'))
         AS reason,
       recovered, bool_and(recovered) OVER (PARTITION BY fetched_at, vs_currency) AS fetch_complete
FROM tried
QUALIFY NOT usable
