-- Per company text: lines, units, distinct agents and countries.
SELECT company, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units,
       count(DISTINCT caller_id) AS agents, count(DISTINCT country) AS countries
FROM deal_lines GROUP BY company
