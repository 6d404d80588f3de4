-- uses: cleaned
SELECT fetched_at, strftime(fetched_at, '%Y-%m') AS snapshot_month, count(*) AS records,
       count(DISTINCT id) AS distinct_ids,
       count(*) FILTER (market_cap_category = 'unranked') AS unranked_records,
       sum(market_cap) AS total_market_cap
FROM cleaned
GROUP BY ALL
