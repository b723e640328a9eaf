-- Call success rate per called country and UTC hour of day.
WITH c AS (SELECT DISTINCT ON (call_id) call_id, called_at, outcome, country FROM call_log)
SELECT country, CAST(hour(called_at AT TIME ZONE 'UTC') AS INTEGER) AS hour_of_day, count(*) AS calls,
       count(*) FILTER (WHERE outcome = 'success') AS successes,
       round(count(*) FILTER (WHERE outcome = 'success') / count(*) * 100, 2) AS success_rate
FROM c GROUP BY 1, 2
