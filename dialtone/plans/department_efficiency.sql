-- Per buyer country, the three departments with the best sale-weighted success rate.
WITH s AS (
  SELECT d.country, a.area, sum(a.calls_successful) / nullif(sum(a.calls_made), 0) * 100 AS rate
  FROM deal_lines d JOIN agent_activity a ON d.caller_id = a.id
  GROUP BY d.country, a.area
), r AS (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY rate DESC NULLS LAST, area ASC NULLS LAST) AS rn
  FROM s
)
SELECT country, area, round(rate, 2) AS success_rate FROM r WHERE rn <= 3
