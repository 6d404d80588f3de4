-- uses: closes, daily_returns
SELECT id, market_date,
       avg(close_price) OVER last_7 AS avg_close_7d, avg(close_price) OVER last_30 AS avg_close_30d,
       count(daily_return) OVER last_7 AS returns_7d,
       count(daily_return) OVER last_30 AS returns_30d,
       stddev_samp(daily_return) OVER last_7 AS volatility_7d,
       stddev_samp(daily_return) OVER last_30 AS volatility_30d
FROM closes
LEFT JOIN daily_returns USING (id, market_date, close_price)
WINDOW last_7 AS (PARTITION BY id ORDER BY market_date RANGE INTERVAL 6 DAYS PRECEDING),
       last_30 AS (PARTITION BY id ORDER BY market_date RANGE INTERVAL 29 DAYS PRECEDING)
