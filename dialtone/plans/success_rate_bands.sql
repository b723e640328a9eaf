-- Agents per department and ten-point band of call success rate.
SELECT area,
       CAST(least(10 * floor(10 * CAST(calls_successful AS BIGINT) / calls_made), 100) AS INTEGER) AS band,
       count(*) AS agents
FROM agent_activity
WHERE calls_made > 0 AND calls_successful IS NOT NULL
GROUP BY 1, 2
