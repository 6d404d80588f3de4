-- The last usable response of each page, or its last response if none is usable.
-- uses: graded_responses
SELECT *
FROM graded_responses
QUALIFY row_number() OVER (
  PARTITION BY fetched_at, vs_currency, page ORDER BY usable DESC, request_id DESC
) = 1
