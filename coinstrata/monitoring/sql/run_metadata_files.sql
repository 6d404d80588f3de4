WITH listed AS (
  SELECT run_id, run_timestamp, stage, document,
         unnest(range(1, 1 + json_array_length(document, '$.files')::BIGINT)) AS file_index,
         unnest(json_extract(document, '$.files[*]')) AS file
  FROM (SELECT *, TRY_CAST(metadata AS JSON) AS document FROM run_log)
  WHERE json_type(document, '$.files') = 'ARRAY'
)
SELECT run_id, file_index::INTEGER AS file_index, run_timestamp, stage,
  if(json_type(file, '$.format') = 'VARCHAR', (file ->> '$.format'), NULL) AS storage_format,
  if(json_type(file, '$.path') = 'VARCHAR', (file ->> '$.path'), NULL) AS file_path,
  CASE WHEN json_type(file, '$.size_kb') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
       THEN TRY_CAST((file ->> '$.size_kb') AS DOUBLE) END AS size_kb,
  CASE WHEN json_type(document, '$.records_count') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST((document ->> '$.records_count') AS BIGINT) END AS records_count
FROM listed
