-- An asset's last quote of each day.
-- uses: quotes
SELECT id, fetched_at::DATE AS market_date, arg_max(price, fetched_at) AS close_price
FROM quotes
GROUP BY ALL
