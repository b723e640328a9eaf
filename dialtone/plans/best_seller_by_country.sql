-- Per buyer country, the agent name with the highest sale-weighted sales amount.
WITH s AS (
  SELECT p.name, d.country, sum(CAST(p.sales_amount AS DECIMAL(20, 6))) AS total
  FROM deal_lines d JOIN agent_profiles p ON d.caller_id = p.id
  GROUP BY p.name, d.country
), r AS (
  SELECT *, row_number() OVER (PARTITION BY country ORDER BY total DESC NULLS LAST, name ASC NULLS LAST) AS rn
  FROM s
)
SELECT name, country, CAST(round(total, 2) AS DOUBLE) AS total_sales FROM r WHERE rn = 1
