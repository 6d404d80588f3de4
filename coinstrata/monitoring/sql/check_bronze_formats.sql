WITH json_files AS (
  SELECT landing_root, left(file_path, -5) AS file_stem, size_bytes AS json_bytes
  FROM landed_files WHERE ends_with(file_path, '.json')
), parquet_files AS (
  SELECT landing_root, left(file_path, -8) AS file_stem, size_bytes AS parquet_bytes
  FROM landed_files WHERE ends_with(file_path, '.parquet')
)
SELECT *,
  CASE WHEN json_bytes IS NULL THEN 'json_missing'
       WHEN parquet_bytes IS NULL THEN 'parquet_missing'
       WHEN json_bytes <= 0 OR parquet_bytes <= 0 THEN 'empty_file'
       ELSE 'ok' END AS outcome,
  if(outcome = 'ok', (json_bytes - parquet_bytes) / json_bytes * 100, NULL) AS saving_pct
FROM json_files
FULL JOIN parquet_files USING (landing_root, file_stem)
