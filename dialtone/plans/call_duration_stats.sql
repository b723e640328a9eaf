-- Per outcome: calls, timed calls, mean, maximum and exact median duration.
WITH c AS (SELECT DISTINCT ON (call_id) call_id, outcome, duration_s FROM call_log)
SELECT outcome, count(*) AS calls, count(duration_s) AS timed, avg(duration_s) AS mean_s, max(duration_s) AS max_s,
       quantile_cont(duration_s, 0.5) AS median_s
FROM c GROUP BY outcome
