-- Each tick with an asset and a positive, finite price and quantity, once.
SELECT DISTINCT *
FROM exchange_ticks
WHERE asset_id IS NOT NULL AND price > 0 AND isfinite(price) AND quantity > 0 AND isfinite(quantity)
