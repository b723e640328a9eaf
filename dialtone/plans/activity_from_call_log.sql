-- Each agent's call counters rebuilt from the call log.
WITH c AS (SELECT DISTINCT ON (call_id) call_id, caller_id, outcome FROM call_log)
SELECT caller_id AS id, count(*) AS calls_made, count(*) FILTER (WHERE outcome = 'success') AS calls_successful
FROM c GROUP BY caller_id
