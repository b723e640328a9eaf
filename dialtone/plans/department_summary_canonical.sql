-- Department totals with every spelling of a department counted, beside those of its exact name.
WITH f AS (
  SELECT *, lower(regexp_replace(area, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS k FROM agent_activity
), j AS (
  SELECT a.area AS exact, a.calls_made, a.calls_successful, CAST(p.sales_amount AS DECIMAL(20, 6)) AS amount,
         CASE k WHEN 'it' THEN 'IT' WHEN 'marketing' THEN 'Marketing' WHEN 'finance' THEN 'Finance'
                WHEN 'hr' THEN 'HR' WHEN 'games' THEN 'Games' ELSE a.area END AS area
  FROM f a JOIN agent_profiles p ON a.id = p.id
), t AS (
  SELECT area, CAST(round(sum(amount), 2) AS DOUBLE) AS total_sales,
         CASE WHEN sum(calls_made) > 0 THEN round(sum(calls_successful) / sum(calls_made) * 100, 2) ELSE 0.0 END AS success_rate
  FROM j GROUP BY area
), e AS (
  SELECT exact, CAST(round(sum(amount), 2) AS DOUBLE) AS total_sales,
         CASE WHEN sum(calls_made) > 0 THEN round(sum(calls_successful) / sum(calls_made) * 100, 2) ELSE 0.0 END AS success_rate
  FROM j GROUP BY exact
)
SELECT t.area, t.total_sales, t.success_rate, e.total_sales AS exact_total_sales, e.success_rate AS exact_success_rate
FROM t LEFT JOIN e ON t.area IS NOT DISTINCT FROM e.exact
