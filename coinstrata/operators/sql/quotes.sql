-- An asset's highest positive price in each snapshot.
-- uses: parsed
SELECT id, fetched_at, max(current_price) AS price
FROM parsed
WHERE id IS NOT NULL AND current_price > 0
GROUP BY ALL
