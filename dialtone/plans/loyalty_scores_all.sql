-- Repeat-weighted sales score for every agent name, department and company.
WITH g AS (
  SELECT p.name, a.area, d.company, count(p.sales_amount) AS repeat_sales,
         sum(CAST(p.sales_amount AS DECIMAL(20, 6))) AS total
  FROM agent_activity a JOIN agent_profiles p ON a.id = p.id JOIN deal_lines d ON d.caller_id = a.id
  GROUP BY p.name, a.area, d.company
)
SELECT name, area, company, repeat_sales, CAST(round(total, 2) AS DOUBLE) AS total_sales,
       CAST(round(CAST(repeat_sales AS DECIMAL(38, 0)) * total, 2) AS DOUBLE) AS total_sales_to_company
FROM g
