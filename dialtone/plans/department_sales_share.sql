-- Per department: agents, exact total sales and share of all sales.
WITH g AS (
  SELECT a.area, count(*) AS agents, sum(CAST(p.sales_amount AS DECIMAL(20, 6))) AS s
  FROM agent_activity a JOIN agent_profiles p ON a.id = p.id
  GROUP BY a.area
)
SELECT area, agents, CAST(round(s, 2) AS DOUBLE) AS total_sales,
       CAST(round(s * 100 / nullif(sum(s) OVER (), 0), 2) AS DOUBLE) AS share_pct
FROM g
