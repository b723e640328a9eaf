-- Per company, the agent holding most of its lines and that agent's share.
WITH n AS (
  SELECT company, caller_id, count(*) AS c FROM deal_lines WHERE company IS NOT NULL GROUP BY company, caller_id
), r AS (
  SELECT *, sum(c) OVER (PARTITION BY company) AS lines,
         row_number() OVER (PARTITION BY company ORDER BY c DESC, caller_id ASC) AS rn
  FROM n
)
SELECT company, CAST(lines AS BIGINT) AS lines, caller_id AS owner_id, c AS owner_lines,
       round(c / lines, 4) AS owner_share
FROM r WHERE rn = 1
