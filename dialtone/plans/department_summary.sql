-- Per department: exact total sales and pooled call success rate.
SELECT a.area,
       CAST(round(sum(CAST(p.sales_amount AS DECIMAL(20, 6))), 2) AS DOUBLE) AS total_sales,
       CASE WHEN sum(a.calls_made) > 0
            THEN round(sum(a.calls_successful) / sum(a.calls_made) * 100, 2)
            ELSE 0.0 END AS success_rate
FROM agent_activity a JOIN agent_profiles p ON a.id = p.id
GROUP BY a.area
