-- uses: valid_ticks, quotes
SELECT tick_id, asset_id, venue, traded_at, tick.price,
       if(traded_at <= fetched_at + INTERVAL 24 HOURS, fetched_at, NULL) AS quote_at,
       if(quote_at IS NULL, NULL, quote.price) AS quote_price,
       (tick.price - quote_price) / quote_price * 100 AS deviation_pct
FROM valid_ticks tick
ASOF LEFT JOIN quotes quote ON id = asset_id AND traded_at >= fetched_at
