-- Every deal beside what was billed for it.
WITH b AS (SELECT deal_id, count(*) AS invoices, sum(quantity) AS units FROM invoice_lines GROUP BY deal_id),
d AS (SELECT id, list(DISTINCT quantity) FILTER (WHERE quantity IS NOT NULL) AS sold FROM deal_lines GROUP BY id)
SELECT coalesce(d.id, b.deal_id) AS deal_id, coalesce(b.invoices, 0) AS invoices, CAST(b.units AS BIGINT) AS billed_units,
       CASE WHEN d.id IS NULL THEN 'unknown_deal' WHEN b.invoices IS NULL THEN 'not_invoiced'
            WHEN list_contains(d.sold, b.units) THEN 'matched' ELSE 'differs' END AS status
FROM d FULL JOIN b ON d.id = b.deal_id
