-- Billed revenue per month and seller's department.
WITH s AS (SELECT id, min(caller_id) AS caller_id FROM deal_lines GROUP BY id),
f AS (SELECT id, area, lower(regexp_replace(area, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')) AS k FROM agent_activity),
a AS (
  SELECT id, min(CASE k WHEN 'it' THEN 'IT' WHEN 'marketing' THEN 'Marketing' WHEN 'finance' THEN 'Finance'
                 WHEN 'hr' THEN 'HR' WHEN 'games' THEN 'Games' ELSE area END) AS area
  FROM f GROUP BY id
)
SELECT CAST(date_trunc('month', i.invoiced_at) AS DATE) AS month, a.area, count(*) AS lines,
       CAST(round(sum(i.quantity * CAST(i.unit_price AS DECIMAL(18, 6))), 2) AS DOUBLE) AS revenue
FROM invoice_lines i LEFT JOIN s ON i.deal_id = s.id LEFT JOIN a ON s.caller_id = a.id
GROUP BY ALL
