-- The records of complete fetches, with their cleaned rank and whether they belong in the mart.
-- uses: chosen_responses, page_records
SELECT *,
  coalesce(CASE WHEN market_cap_rank = floor(market_cap_rank)
                THEN TRY_CAST(market_cap_rank AS INTEGER) END, 999) AS clean_rank,
  clean_rank <= 50 AND market_cap IS NOT NULL AS in_mart
FROM page_records
ANTI JOIN (FROM chosen_responses WHERE NOT usable) USING (fetched_at, vs_currency)
