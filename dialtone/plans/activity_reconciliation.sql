-- Uploaded call counters per agent beside those rebuilt from the call log.
WITH c AS (SELECT DISTINCT ON (call_id) call_id, caller_id, outcome FROM call_log),
l AS (SELECT caller_id AS id, count(*) AS log_made, count(*) FILTER (WHERE outcome = 'success') AS log_successful
      FROM c GROUP BY caller_id),
a AS (SELECT id, count(*) AS activity_rows, CAST(sum(calls_made) AS BIGINT) AS activity_made,
             CAST(sum(calls_successful) AS BIGINT) AS activity_successful
      FROM agent_activity GROUP BY id)
SELECT coalesce(a.id, l.id) AS id, coalesce(a.activity_rows, 0) AS activity_rows, a.activity_made,
       a.activity_successful, coalesce(l.log_made, 0) AS log_made, coalesce(l.log_successful, 0) AS log_successful,
       a.activity_made - coalesce(l.log_made, 0) AS diff_made
FROM a FULL OUTER JOIN l ON a.id = l.id
