-- One event per call id.
SELECT DISTINCT ON (call_id) * FROM call_log
