-- Contact persons that several agents sold to.
SELECT company, recipient, count(DISTINCT caller_id) AS agents, count(*) AS lines,
       list_sort(list_distinct(list(caller_id))) AS caller_ids
FROM deal_lines WHERE company IS NOT NULL AND recipient IS NOT NULL
GROUP BY company, recipient HAVING count(DISTINCT caller_id) >= 2
