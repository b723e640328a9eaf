-- Calls, successes and success rate per UTC clock hour.
WITH c AS (SELECT DISTINCT ON (call_id) call_id, called_at, outcome FROM call_log)
SELECT timezone('UTC', date_trunc('hour', called_at AT TIME ZONE 'UTC')) AS hour_start, count(*) AS calls,
       count(*) FILTER (WHERE outcome = 'success') AS successes,
       round(count(*) FILTER (WHERE outcome = 'success') / count(*) * 100, 2) AS success_rate
FROM c GROUP BY 1
