-- uses: banded
SELECT fetched_at::DATE AS market_date,
       coalesce(banded.market_cap_category, 'all') AS market_cap_category,
       coalesce(banded.price_trend_category, 'all') AS price_trend_category,
       coalesce(banded.liquidity_category, 'all') AS liquidity_category,
       count(*) AS records, count(DISTINCT id) AS assets,
       avg(price_volatility_24h) AS avg_volatility
FROM banded
GROUP BY market_date,
         CUBE (banded.market_cap_category, banded.price_trend_category, banded.liquidity_category)
