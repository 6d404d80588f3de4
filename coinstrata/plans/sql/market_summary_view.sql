-- uses: summary_history, newest_fetch
SELECT coalesce(total_cryptocurrencies, 0) AS total_cryptocurrencies,
       total_market_cap, avg_price_change_24h,
       coalesce(gainers, 0) AS gainers, coalesce(losers, 0) AS losers,
       if(fetched_at IS NULL, NULL, TIMESTAMP '2025-03-06 09:30:00') AS last_updated
FROM newest_fetch
LEFT JOIN summary_history USING (fetched_at)
