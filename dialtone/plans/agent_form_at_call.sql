-- Each agent's calls and successes received in the 30 days before each call started.
WITH c AS (SELECT DISTINCT call_id, caller_id, called_at, received_at, outcome FROM call_log),
k AS (
  SELECT c.call_id, c.caller_id, count(o.call_id) AS known_calls,
         count(*) FILTER (WHERE o.outcome = 'success') AS known_successes
  FROM c LEFT JOIN c o ON o.caller_id = c.caller_id AND o.call_id <> c.call_id
    AND o.received_at >= c.called_at - INTERVAL 30 DAY AND o.received_at < c.called_at
  GROUP BY c.call_id, c.caller_id
)
SELECT *, CASE WHEN known_calls > 0 THEN round(known_successes / known_calls * 100, 2) END AS success_rate FROM k
