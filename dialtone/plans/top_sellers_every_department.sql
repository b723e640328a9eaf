-- The 100 agents with the highest sales amount in every department.
WITH j AS (
  SELECT a.area, a.id, a.calls_made, a.calls_successful, p.name, p.address, p.sales_amount
  FROM agent_activity a JOIN agent_profiles p ON a.id = p.id
), r AS (
  SELECT *, row_number() OVER (PARTITION BY area ORDER BY sales_amount DESC NULLS LAST, id ASC NULLS LAST,
      calls_made ASC NULLS LAST, calls_successful ASC NULLS LAST, name ASC NULLS LAST, address ASC NULLS LAST) AS rn
  FROM j
)
SELECT area, CAST(rn AS INTEGER) AS rank, id, name, sales_amount FROM r WHERE rn <= 100
