-- uses: closes
SELECT today.*,
       today.close_price / d1.close_price - 1 AS return_1d,
       today.close_price / d7.close_price - 1 AS return_7d,
       today.close_price / d30.close_price - 1 AS return_30d
FROM closes today
LEFT JOIN closes d1 ON d1.id = today.id AND d1.market_date = today.market_date - 1
LEFT JOIN closes d7 ON d7.id = today.id AND d7.market_date = today.market_date - 7
LEFT JOIN closes d30 ON d30.id = today.id AND d30.market_date = today.market_date - 30
