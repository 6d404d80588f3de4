-- uses: banded, snapshot_steps
WITH members AS (
  SELECT fetched_at AS member_at, id, min(market_cap_rank) AS member_rank
  FROM banded WHERE in_mart AND id IS NOT NULL GROUP BY ALL
)
SELECT fetched_at, id, previous_fetched_at,
       if(min(member_at) = fetched_at, 'entered', 'left') AS movement,
       min(member_rank) AS member_rank
FROM snapshot_steps
JOIN members ON member_at BETWEEN previous_fetched_at AND fetched_at
GROUP BY fetched_at, id, previous_fetched_at
HAVING count(*) = 1
