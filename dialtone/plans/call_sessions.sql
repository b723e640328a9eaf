-- Each agent's calls grouped into sessions split by breaks longer than 30 minutes.
WITH c AS (SELECT DISTINCT ON (call_id) call_id, caller_id, called_at, outcome FROM call_log),
p AS (SELECT *, lag(called_at) OVER (PARTITION BY caller_id ORDER BY called_at, call_id) AS prev FROM c),
s AS (SELECT *, CASE WHEN prev IS NULL OR epoch_us(called_at) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END AS st FROM p),
n AS (SELECT *, sum(st) OVER (PARTITION BY caller_id ORDER BY called_at, call_id ROWS UNBOUNDED PRECEDING) AS sid FROM s)
SELECT caller_id, min(called_at) AS session_start, max(called_at) AS session_end, count(*) AS calls,
       count(*) FILTER (WHERE outcome = 'success') AS successes
FROM n GROUP BY caller_id, sid
