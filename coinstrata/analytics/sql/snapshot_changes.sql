-- uses: dedup_quotes, snapshot_steps
WITH later AS (
  FROM snapshot_steps JOIN dedup_quotes USING (fetched_at)
), earlier AS (
  SELECT step.*, quote.* EXCLUDE (fetched_at)
  FROM snapshot_steps step JOIN dedup_quotes quote ON quote.fetched_at = step.previous_fetched_at
)
SELECT fetched_at, id, previous_fetched_at,
  if(earlier.copies IS NULL, 'added', if(later.copies IS NULL, 'removed', 'changed'))
    AS change_type,
  earlier.current_price AS old_price, later.current_price AS new_price,
  earlier.market_cap AS old_market_cap, later.market_cap AS new_market_cap,
  earlier.market_cap_rank AS old_rank, later.market_cap_rank AS new_rank
FROM earlier
FULL JOIN later USING (fetched_at, id, previous_fetched_at)
WHERE old_price IS DISTINCT FROM new_price
   OR old_market_cap IS DISTINCT FROM new_market_cap
   OR old_rank IS DISTINCT FROM new_rank
