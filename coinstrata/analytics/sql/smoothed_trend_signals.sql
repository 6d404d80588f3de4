-- uses: quotes
WITH averaged AS (
  SELECT id, fetched_at, price,
    list_reduce(so_far, lambda mean, next: mean + 2 / 13 * (next - mean)) AS fast_average,
    list_reduce(so_far, lambda mean, next: mean + 2 / 27 * (next - mean)) AS slow_average
  FROM (SELECT *, list(price) OVER (PARTITION BY id ORDER BY fetched_at) AS so_far FROM quotes)
)
SELECT *, CASE WHEN fast_average > 1.001 * slow_average THEN 'up'
               WHEN fast_average < 0.999 * slow_average THEN 'down'
               ELSE 'flat' END AS trend_signal
FROM averaged
