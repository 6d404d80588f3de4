-- Every recorded response, and whether it is usable.
SELECT *,
  coalesce(
    http_status = 200 AND json_type(document) = 'ARRAY'
      AND len(list_filter(json_type(document, '$[*]'), lambda kind: kind <> 'OBJECT')) = 0,
    false
  ) AS usable
FROM (SELECT *, TRY_CAST(body AS JSON) AS document FROM api_pages)
