-- Counts of data problems per input table.
WITH act_ids AS (SELECT id, count(*) AS n FROM agent_activity GROUP BY id),
prof_ids AS (SELECT id, count(*) AS n FROM agent_profiles GROUP BY id),
line_rows AS (SELECT count(*) AS n FROM (SELECT DISTINCT * FROM deal_lines))
SELECT 'agent_activity' AS table_name, 'duplicate_id' AS "check", CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS count FROM act_ids
UNION ALL SELECT 'agent_activity', 'null_area', count(*) FILTER (WHERE area IS NULL) FROM agent_activity
UNION ALL SELECT 'agent_activity', 'unknown_area', count(*) FILTER (WHERE area NOT IN ('IT', 'Marketing', 'Finance', 'HR', 'Games')) FROM agent_activity
UNION ALL SELECT 'agent_activity', 'null_calls', count(*) FILTER (WHERE calls_made IS NULL OR calls_successful IS NULL) FROM agent_activity
UNION ALL SELECT 'agent_activity', 'success_above_made', count(*) FILTER (WHERE calls_successful > calls_made) FROM agent_activity
UNION ALL SELECT 'agent_profiles', 'duplicate_id', CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) FROM prof_ids
UNION ALL SELECT 'agent_profiles', 'null_sales_amount', count(*) FILTER (WHERE sales_amount IS NULL) FROM agent_profiles
UNION ALL SELECT 'agent_profiles', 'no_zip', count(*) FILTER (WHERE address IS NULL OR NOT regexp_matches(address, '[0-9]{4} [A-Za-z0-9_]{2}')) FROM agent_profiles
UNION ALL SELECT 'deal_lines', 'unknown_caller', count(*) FROM deal_lines WHERE caller_id NOT IN (SELECT id FROM agent_activity)
UNION ALL SELECT 'deal_lines', 'repeated_row', (SELECT count(*) FROM deal_lines) - (SELECT n FROM line_rows)
UNION ALL SELECT 'deal_lines', 'null_quantity', count(*) FILTER (WHERE quantity IS NULL) FROM deal_lines
UNION ALL SELECT 'deal_lines', 'nonpositive_quantity', count(*) FILTER (WHERE quantity <= 0) FROM deal_lines
UNION ALL SELECT 'deal_lines', 'unknown_country', count(*) FILTER (WHERE country NOT IN ('Netherlands', 'Belgium', 'Germany', 'France', 'Luxembourg')) FROM deal_lines
