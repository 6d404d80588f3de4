-- uses: banded
SELECT fetched_at, table_name, id, if(id IS NULL, 'null_key', 'repeated_key') AS violation,
       count(*) AS row_count
FROM (
  SELECT fetched_at, 'staging' AS table_name, id FROM banded
  UNION ALL SELECT fetched_at, 'mart', id FROM banded WHERE in_mart
)
GROUP BY ALL
HAVING id IS NULL OR count(*) > 1
