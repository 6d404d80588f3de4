-- uses: valid_ticks
WITH hourly AS (
  SELECT asset_id, date_trunc('hour', traded_at) AS hour_start, count(*) AS ticks,
         sum(price * quantity) AS turnover
  FROM valid_ticks GROUP BY ALL
)
SELECT *,
       sum(turnover) OVER (
         PARTITION BY asset_id ORDER BY hour_start
         RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING
       ) / 24 AS baseline_turnover,
       turnover / baseline_turnover AS spike_ratio
FROM hourly
QUALIFY baseline_turnover > 0 AND turnover > 5 * baseline_turnover
    AND min(hour_start) OVER (PARTITION BY asset_id) <= hour_start - INTERVAL 24 HOURS
