-- uses: daily_returns
WITH listed AS (
  SELECT DISTINCT id, lower(trim(entry, ' ')) AS label
  FROM (SELECT asset_id AS id, unnest(categories) AS entry FROM tracked_assets)
  WHERE label <> ''
)
SELECT market_date, coalesce(label, 'uncategorized') AS category, count(*) AS assets,
       count(*) FILTER (daily_return > 0) AS gainers, avg(daily_return) AS avg_return,
       median(daily_return) AS median_return
FROM daily_returns
LEFT JOIN listed USING (id)
GROUP BY ALL
