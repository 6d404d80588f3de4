-- uses: page_records
SELECT entry.key AS attribute,
       CASE WHEN entry.type = 'VARCHAR' THEN 'string'
            WHEN entry.type IN ('BOOLEAN', 'OBJECT', 'ARRAY', 'NULL') THEN lower(entry.type)
            ELSE 'number' END AS json_type,
       count(DISTINCT (request_id, item_index)) AS records,
       min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at
FROM page_records, json_each(item) AS entry
GROUP BY ALL
