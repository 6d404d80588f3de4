WITH candidates AS (
  SELECT *, regexp_extract(file_path, '\.(json|parquet)$', 1) AS storage_format
  FROM landed_files
  WHERE storage_format <> ''
), chosen AS (
  SELECT *,
    (SELECT count(*) FROM candidates other
     WHERE other.landing_root = own.landing_root AND other.storage_format = 'json'
       AND other.modified_at > own.modified_at) AS newer_json_files
  FROM (
    FROM candidates
    QUALIFY row_number() OVER (
      PARTITION BY landing_root ORDER BY storage_format DESC, modified_at DESC, file_path DESC
    ) = 1
  ) own
)
SELECT landing_root, file_path, storage_format, modified_at, size_bytes, newer_json_files
FROM (SELECT DISTINCT landing_root FROM landed_files)
LEFT JOIN chosen USING (landing_root)
