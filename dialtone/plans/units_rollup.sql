-- Units and lines by department and buyer country, with subtotals and a grand total.
SELECT CAST(CASE grouping(a.area, d.country) WHEN 0 THEN 2 WHEN 1 THEN 1 ELSE 0 END AS INTEGER) AS level,
       a.area, d.country, count(*) AS lines, CAST(sum(d.quantity) AS BIGINT) AS units
FROM deal_lines d JOIN agent_activity a ON d.caller_id = a.id
GROUP BY ROLLUP (a.area, d.country)
