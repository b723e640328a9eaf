-- How many days pass until a company buys again, counting those still waiting.
WITH f AS (SELECT id, lower(trim(regexp_replace(company, '[\s\p{Z}]+', ' ', 'g'))) AS company FROM deal_lines),
b AS (SELECT id, min(company) AS company FROM f WHERE company <> '' GROUP BY id),
d AS (
  SELECT DISTINCT b.company, CAST(i.invoiced_at AS DATE) AS day
  FROM invoice_lines i JOIN b ON i.deal_id = b.id WHERE i.quantity > 0
), w AS (SELECT day, lead(day) OVER (PARTITION BY company ORDER BY day) AS next_day FROM d),
l AS (
  SELECT CAST(coalesce(next_day, (SELECT CAST(max(invoiced_at) AS DATE) FROM invoice_lines)) - day AS INTEGER) AS days,
         count(next_day) AS bought, count(*) - count(next_day) AS cut_off
  FROM w GROUP BY 1
), r AS (
  SELECT days, (SELECT sum(bought + cut_off) FROM l m WHERE m.days >= l.days) AS waiting, bought, cut_off FROM l WHERE days > 0
)
SELECT days, CAST(waiting AS BIGINT) AS waiting, bought, cut_off,
       (SELECT product(1 - q.bought / q.waiting) FROM r q WHERE q.days <= r.days) AS share_waiting
FROM r
