SELECT fetched_at::DATE AS snapshot_date, * EXCLUDE (roi),
       roi.times AS roi_times, roi.currency AS roi_currency, roi.percentage AS roi_percentage
FROM market_snapshots
