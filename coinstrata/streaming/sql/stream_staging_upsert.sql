-- uses: dedup_quotes
SELECT id, * EXCLUDE (id, copies)
FROM dedup_quotes
QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY id)
