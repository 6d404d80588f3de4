-- uses: stream_staging_upsert, newest_fetch
WITH sightings AS (
  SELECT id,
         bool_or(fetched_at = (FROM newest_fetch)) AS in_newest,
         bool_or(fetched_at < (FROM newest_fetch)) AS in_older
  FROM market_snapshots
  GROUP BY id
)
SELECT latest.*, if(NOT in_older, 'inserted', if(in_newest, 'updated', 'kept')) AS merge_action
FROM stream_staging_upsert latest
JOIN sightings USING (id)
