-- The bronze manifest without its sizes, which depend on the writer.
-- uses: landed_records
SELECT fetched_at, vs_currency, storage_format, fetched_at::DATE AS snapshot_date,
       strftime(fetched_at, '%Y%m%d_%H%M%S') AS snapshot_stamp, count(*) AS records_count,
       storage_format = 'parquet' AS is_primary
FROM (SELECT *, unnest(['json', 'parquet']) AS storage_format FROM landed_records)
GROUP BY ALL
