-- Per agent, sessions per active day and mean session length.
WITH c AS (SELECT DISTINCT ON (call_id) call_id, caller_id, called_at FROM call_log),
p AS (SELECT *, lag(called_at) OVER (PARTITION BY caller_id ORDER BY called_at, call_id) AS prev FROM c),
s AS (SELECT *, CASE WHEN prev IS NULL OR epoch_us(called_at) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END AS st FROM p),
n AS (SELECT *, sum(st) OVER (PARTITION BY caller_id ORDER BY called_at, call_id ROWS UNBOUNDED PRECEDING) AS sid FROM s),
g AS (SELECT caller_id, min(called_at) AS a, max(called_at) AS b FROM n GROUP BY caller_id, sid)
SELECT caller_id, count(*) AS sessions, count(DISTINCT CAST(a AS DATE)) AS active_days,
       count(*) / count(DISTINCT CAST(a AS DATE)) AS sessions_per_day,
       sum(epoch_us(b) - epoch_us(a)) / count(*) / 1e6 AS mean_session_s
FROM g GROUP BY caller_id
