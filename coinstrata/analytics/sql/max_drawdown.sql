-- uses: closes
WITH falls AS (
  SELECT *, max(close_price) OVER (PARTITION BY id ORDER BY market_date) AS peak,
         (close_price - peak) / peak * 100 AS drawdown
  FROM closes
), worst AS (
  SELECT id, peak, drawdown, if(drawdown < 0, market_date, NULL) AS trough_date
  FROM falls
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY drawdown, market_date) = 1
)
SELECT id, drawdown AS max_drawdown_pct,
       max(market_date) FILTER (market_date < trough_date AND close_price = peak) AS peak_date,
       trough_date,
       min(market_date) FILTER (market_date > trough_date AND close_price >= peak) AS recovery_date
FROM worst
JOIN closes USING (id)
GROUP BY id, drawdown, trough_date
