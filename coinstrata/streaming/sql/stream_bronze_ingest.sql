-- uses: graded_responses
SELECT fetched_at, vs_currency, count(*) FILTER (usable) AS records,
       count(DISTINCT (item ->> '$.id')) AS distinct_ids,
       count(*) FILTER (NOT usable) AS rejected_responses
FROM (
  SELECT fetched_at, vs_currency, usable, unnest(json_extract(document, '$[*]')) AS item
  FROM graded_responses WHERE usable
  UNION ALL
  SELECT fetched_at, vs_currency, usable, NULL FROM graded_responses WHERE NOT usable
)
GROUP BY ALL
