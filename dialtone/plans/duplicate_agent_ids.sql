-- Ids with two or more rows in the activity or profile table.
SELECT 'agent_activity' AS table_name, id, count(*) AS row_count,
       count(DISTINCT (id, area, calls_made, calls_successful)) AS distinct_rows
FROM agent_activity GROUP BY id HAVING count(*) >= 2
UNION ALL
SELECT 'agent_profiles', id, count(*), count(DISTINCT (id, name, address, sales_amount))
FROM agent_profiles GROUP BY id HAVING count(*) >= 2
