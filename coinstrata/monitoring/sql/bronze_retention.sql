WITH folders AS (
  SELECT landing_root, TRY_CAST(folder AS DATE) AS folder_date, count(*) AS files,
         sum(size_bytes)::BIGINT AS total_bytes
  FROM (SELECT *, string_split(file_path, '/')[-2] AS folder FROM landed_files)
  WHERE regexp_full_match(folder, '\d{4}-\d\d-\d\d') AND year(folder_date) > 0
  GROUP BY ALL
)
SELECT *, (DATE '2025-03-06' - folder_date)::INTEGER AS age_days,
  if(age_days > 30 AND folder_date < max(folder_date) OVER (PARTITION BY landing_root),
     'archive', 'keep') AS retention_action
FROM folders
