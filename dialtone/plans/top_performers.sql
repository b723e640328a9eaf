-- Up to three agents per department with a rounded success rate above 75.
WITH j AS (
  SELECT a.area, a.id, p.name, p.sales_amount,
         CASE WHEN a.calls_successful IS NULL THEN NULL
              WHEN a.calls_made > 0 THEN round(a.calls_successful / a.calls_made * 100, 2)
              ELSE 0.0 END AS success_rate
  FROM agent_activity a JOIN agent_profiles p ON a.id = p.id
), r AS (
  SELECT *, row_number() OVER (PARTITION BY area ORDER BY success_rate DESC NULLS LAST,
      sales_amount DESC NULLS LAST, id ASC NULLS LAST, name ASC NULLS LAST) AS rn
  FROM j
)
SELECT area, CAST(rn AS INTEGER) AS rank, name, round(sales_amount, 2) AS sales_amount, success_rate
FROM r WHERE rn <= 3 AND success_rate > 75.0
