-- Each asset in turn is tried as the largest one that stays under the limit.
-- uses: dedup_quotes
WITH tried AS (
  SELECT fetched_at, id, market_cap, count(*) OVER snapshot AS assets,
         market_cap / sum(market_cap) OVER snapshot AS raw_weight,
         row_number() OVER (snapshot ORDER BY market_cap DESC, id) AS place,
         (1 - 0.1::DOUBLE * (place - 1))
           / sum(market_cap) OVER (snapshot ORDER BY market_cap, id DESC) AS factor
  FROM dedup_quotes
  WHERE market_cap > 0
  WINDOW snapshot AS (PARTITION BY fetched_at)
), solved AS (
  SELECT fetched_at, arg_min(factor, place) AS factor
  FROM tried WHERE factor * market_cap <= 0.1 GROUP BY fetched_at
)
SELECT fetched_at, id, raw_weight,
       if(assets <= 10, 1 / assets, least(0.1, solved.factor * market_cap)) AS capped_weight
FROM tried
LEFT JOIN solved USING (fetched_at)
