-- uses: page_records
SELECT request_id, item_index, fetched_at, vs_currency, page, id, symbol, name, current_price,
       market_cap, market_cap_rank, total_volume, price_change_percentage_24h,
       price_change_percentage_7d, price_change_percentage_30d, roi_times, last_updated
FROM page_records
