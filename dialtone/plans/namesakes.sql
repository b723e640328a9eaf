-- Names held by two or more distinct agent ids.
SELECT name, count(DISTINCT id) AS id_count, list_sort(list_distinct(list(id))) AS ids
FROM agent_profiles WHERE name IS NOT NULL
GROUP BY name HAVING count(DISTINCT id) >= 2
