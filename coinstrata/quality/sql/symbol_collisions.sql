-- uses: cleaned
SELECT fetched_at, symbol, count(DISTINCT id) AS assets,
       first(id ORDER BY market_cap_rank, id) AS leading_id, min(market_cap_rank) AS leading_rank
FROM cleaned
WHERE id IS NOT NULL AND symbol IS NOT NULL
GROUP BY ALL
HAVING assets > 1
