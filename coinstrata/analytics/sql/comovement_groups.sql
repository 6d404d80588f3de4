-- uses: daily_returns, return_correlations
WITH RECURSIVE edges AS (
  SELECT id_a AS id, id_b AS other FROM return_correlations
  UNION ALL SELECT id_b, id_a FROM return_correlations
), reach(id, member) AS (
  SELECT id, id FROM daily_returns GROUP BY id HAVING count(*) >= 20
  UNION
  SELECT reach.id, edges.other FROM reach JOIN edges ON edges.id = reach.member
)
SELECT id, min(member) AS group_id, count(*) AS group_size,
       (SELECT count(*) FROM edges WHERE edges.id = reach.id) AS links
FROM reach
GROUP BY id
