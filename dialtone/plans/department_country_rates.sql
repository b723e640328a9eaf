-- Sale-weighted call success rate for every buyer country and department.
SELECT d.country, a.area, count(*) AS lines,
       round(sum(a.calls_successful) / nullif(sum(a.calls_made), 0) * 100, 2) AS success_rate
FROM deal_lines d JOIN agent_activity a ON d.caller_id = a.id
GROUP BY d.country, a.area
