-- uses: cleaned
SELECT fetched_at, id, symbol, raw_rank, market_cap_rank, market_cap_category
FROM cleaned
WHERE market_cap_rank <= 0
