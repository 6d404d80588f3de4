-- Each close against that of the previous calendar day, where both exist.
-- uses: closes
SELECT today.*, today.close_price / yesterday.close_price - 1 AS daily_return
FROM closes today
JOIN closes yesterday ON yesterday.id = today.id AND yesterday.market_date = today.market_date - 1
