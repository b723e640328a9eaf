-- Deal lines whose agent has no activity row.
SELECT d.* FROM deal_lines d
WHERE NOT EXISTS (SELECT 1 FROM agent_activity a WHERE a.id = d.caller_id)
