-- The three products with most units sold to the Netherlands, per seller department.
WITH t AS (
  SELECT a.area, d.product_sold, CAST(sum(d.quantity) AS BIGINT) AS total_quantity_sold
  FROM deal_lines d JOIN agent_activity a ON d.caller_id = a.id
  WHERE d.country = 'Netherlands'
  GROUP BY a.area, d.product_sold
), r AS (
  SELECT *, row_number() OVER (PARTITION BY area ORDER BY total_quantity_sold DESC NULLS LAST,
      product_sold ASC NULLS LAST) AS rn
  FROM t
)
SELECT area, CAST(rn AS INTEGER) AS rank, product_sold, total_quantity_sold FROM r WHERE rn <= 3
