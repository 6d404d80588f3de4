-- uses: parsed
SELECT fetched_at, count(*) AS total_cryptocurrencies, sum(market_cap) AS total_market_cap,
       avg(move) AS avg_price_change_24h,
       count(*) FILTER (move > 0) AS gainers, count(*) FILTER (move < 0) AS losers
FROM (SELECT *, price_change_percentage_24h AS move FROM parsed)
GROUP BY fetched_at
