-- Agent ids of activity or profiles that sold no deal line.
WITH ids AS (
  SELECT id, true AS a, false AS p FROM agent_activity
  UNION ALL SELECT id, false, true FROM agent_profiles
)
SELECT id, bool_or(a) AS in_activity, bool_or(p) AS in_profiles
FROM ids WHERE id NOT IN (SELECT caller_id FROM deal_lines)
GROUP BY id
