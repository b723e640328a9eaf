-- Per UTC call day: calls, late arrivals and the worst delay in whole seconds.
WITH c AS (SELECT DISTINCT ON (call_id) call_id, called_at, received_at FROM call_log)
SELECT CAST(called_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS calls,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(called_at) > 3600000000) AS late,
       max((epoch_us(received_at) - epoch_us(called_at)) // 1000000) AS max_delay_s
FROM c GROUP BY 1
