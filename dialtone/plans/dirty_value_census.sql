-- Department and country spellings that exact matching misses.
WITH v AS (
  SELECT 'agent_activity' AS table_name, 'area' AS column_name, area AS value FROM agent_activity
    WHERE area IS NOT NULL AND area NOT IN ('IT', 'Marketing', 'Finance', 'HR', 'Games')
  UNION ALL SELECT 'deal_lines', 'country', country FROM deal_lines
    WHERE country IS NOT NULL AND country NOT IN ('Netherlands', 'Belgium', 'Germany', 'France', 'Luxembourg')
  UNION ALL SELECT 'call_log', 'country', country FROM call_log
    WHERE country IS NOT NULL AND country NOT IN ('Netherlands', 'Belgium', 'Germany', 'France', 'Luxembourg')
), c AS (
  SELECT table_name, column_name, value, count(*) AS row_count,
         lower(regexp_replace(value, '^\s+|\s+$', '', 'g')) AS k
  FROM v GROUP BY table_name, column_name, value
)
SELECT table_name, column_name, value, row_count,
       CASE WHEN column_name = 'area' THEN
              CASE k WHEN 'it' THEN 'IT' WHEN 'marketing' THEN 'Marketing' WHEN 'finance' THEN 'Finance'
                     WHEN 'hr' THEN 'HR' WHEN 'games' THEN 'Games' END
            ELSE
              CASE k WHEN 'netherlands' THEN 'Netherlands' WHEN 'belgium' THEN 'Belgium' WHEN 'germany' THEN 'Germany'
                     WHEN 'france' THEN 'France' WHEN 'luxembourg' THEN 'Luxembourg' END
       END AS matches
FROM c
