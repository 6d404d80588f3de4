-- uses: landed_records
WITH landed AS (
  SELECT fetched_at, count(*) AS records, count(*) FILTER (in_mart) AS mart_records,
         count(DISTINCT id) FILTER (in_mart) AS mart_ids,
         count(*) FILTER (clean_rank < 999) AS ranked_records
  FROM landed_records
  WHERE vs_currency = 'usd'
  GROUP BY ALL
), runs AS (
  FROM (SELECT DISTINCT fetched_at FROM api_pages WHERE vs_currency = 'usd')
  LEFT JOIN landed USING (fetched_at)
)
SELECT fetched_at, 'bronze' AS stage, if(records IS NULL, 'failed', 'success') AS status,
       records AS records_processed
FROM runs
UNION ALL
SELECT fetched_at, 'silver', if(records IS NULL, 'skipped', 'success'), records FROM runs
UNION ALL
SELECT fetched_at, 'mart',
       if(records IS NULL, 'skipped', if(mart_records = mart_ids, 'success', 'failed')),
       if(mart_records = mart_ids, mart_records, NULL)
FROM runs
UNION ALL
SELECT fetched_at, 'segments', if(records IS NULL, 'skipped', 'success'), ranked_records FROM runs
