-- Calls, successes and talk time per agent and UTC day.
WITH c AS (SELECT DISTINCT ON (call_id) * FROM call_log)
SELECT caller_id, CAST(called_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS calls,
       count(*) FILTER (WHERE outcome = 'success') AS successes,
       CAST(coalesce(sum(duration_s), 0) AS BIGINT) AS talk_seconds
FROM c GROUP BY 1, 2
