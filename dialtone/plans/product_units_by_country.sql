-- Lines and units per buyer country, seller department and product.
SELECT d.country, a.area, d.product_sold, count(*) AS lines, CAST(sum(d.quantity) AS BIGINT) AS total_quantity_sold
FROM deal_lines d JOIN agent_activity a ON d.caller_id = a.id
GROUP BY d.country, a.area, d.product_sold
