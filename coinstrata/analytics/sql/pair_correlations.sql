-- The correlation of every two assets with 20 common days on which neither is constant.
-- uses: daily_returns
SELECT a.id AS id_a, b.id AS id_b, count(*) AS common_days,
       corr(a.daily_return, b.daily_return) AS correlation
FROM daily_returns a
JOIN daily_returns b ON a.market_date = b.market_date AND a.id < b.id
GROUP BY ALL
HAVING common_days >= 20
   AND min(a.daily_return) < max(a.daily_return) AND min(b.daily_return) < max(b.daily_return)
