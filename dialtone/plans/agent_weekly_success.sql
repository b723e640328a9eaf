-- Per agent and Monday-based UTC week: calls, success rate and change from the week before.
WITH c AS (SELECT DISTINCT ON (call_id) call_id, caller_id, called_at, outcome FROM call_log),
w AS (
  SELECT caller_id, CAST(date_trunc('week', called_at AT TIME ZONE 'UTC') AS DATE) AS week_start, count(*) AS calls,
         count(*) FILTER (WHERE outcome = 'success') AS successes
  FROM c GROUP BY 1, 2
), r AS (SELECT *, round(successes / calls * 100, 2) AS success_rate FROM w)
SELECT r.caller_id, r.week_start, r.calls, r.successes, r.success_rate, r.success_rate - p.success_rate AS change_pts
FROM r LEFT JOIN r p ON p.caller_id = r.caller_id AND p.week_start = r.week_start - INTERVAL 7 DAY
