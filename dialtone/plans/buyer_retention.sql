-- How many companies buy again, by month of first purchase and months since.
WITH f AS (SELECT id, lower(trim(regexp_replace(company, '[\s\p{Z}]+', ' ', 'g'))) AS company FROM deal_lines),
b AS (SELECT id, min(company) AS company FROM f WHERE company <> '' GROUP BY id),
m AS (
  SELECT DISTINCT b.company, CAST(date_trunc('month', i.invoiced_at) AS DATE) AS month
  FROM invoice_lines i JOIN b ON i.deal_id = b.id WHERE i.quantity > 0
), c AS (SELECT company, min(month) AS cohort FROM m GROUP BY company),
n AS (SELECT cohort, count(*) AS companies FROM c GROUP BY cohort)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_after, companies, count(*) AS active,
       round(count(*) / companies, 4) AS share
FROM m JOIN c USING (company) JOIN n USING (cohort)
GROUP BY cohort, month, companies
