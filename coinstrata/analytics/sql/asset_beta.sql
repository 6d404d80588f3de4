-- uses: daily_returns, cap_weighted_index
WITH fitted AS (
  SELECT id, count(*) AS paired_days,
         count(DISTINCT index_return) > 1 AS index_varies,
         count(DISTINCT daily_return) > 1 AS asset_varies,
         regr_slope(daily_return, index_return) AS slope,
         regr_intercept(daily_return, index_return) AS intercept,
         corr(daily_return, index_return) AS pearson
  FROM daily_returns
  JOIN cap_weighted_index USING (market_date)
  GROUP BY id
)
SELECT id, paired_days, if(index_varies, slope, NULL) AS beta,
       if(index_varies, intercept, NULL) AS alpha,
       if(index_varies AND asset_varies, pearson, NULL) AS correlation
FROM fitted
WHERE paired_days >= 20
