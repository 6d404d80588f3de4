-- uses: chosen_responses, landed_records
WITH asked AS (
  SELECT fetched_at, vs_currency, sum(per_page)::BIGINT AS records
  FROM chosen_responses GROUP BY ALL
), counted AS (
  SELECT fetched_at, vs_currency, [
      count(*),
      count(*) FILTER (in_mart),
      count(DISTINCT (clean_rank > 10, clean_rank > 50)) FILTER (clean_rank < 999),
      count(*) FILTER (id IS NULL OR symbol IS NULL OR name IS NULL)
    ] AS actuals
  FROM landed_records
  GROUP BY ALL
)
SELECT *, actual = expected AS passed
FROM (
  SELECT fetched_at, vs_currency,
         unnest(['staging_rows', 'mart_rows', 'segment_rows', 'required_nulls']) AS check_name,
         unnest([records, 50, 3, 0]) AS expected, unnest(actuals) AS actual
  FROM counted JOIN asked USING (fetched_at, vs_currency)
)
