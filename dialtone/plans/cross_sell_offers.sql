-- For each company the five products that companies with the same purchases bought most.
WITH f AS (
  SELECT lower(trim(regexp_replace(company, '[\s\p{Z}]+', ' ', 'g'))) AS company,
         lower(trim(regexp_replace(product_sold, '[\s\p{Z}]+', ' ', 'g'))) AS product
  FROM deal_lines
), b AS (SELECT DISTINCT company, product FROM f WHERE company <> '' AND product <> ''),
t AS (
  SELECT x.product AS had, y.product, count(*) AS tie
  FROM b x JOIN b y ON x.company = y.company AND x.product <> y.product GROUP BY 1, 2
), s AS (
  SELECT b.company, t.product, sum(t.tie) AS score FROM b JOIN t ON b.product = t.had
  WHERE (b.company, t.product) NOT IN (SELECT (company, product) FROM b) GROUP BY 1, 2
), r AS (SELECT *, row_number() OVER (PARTITION BY company ORDER BY score DESC, product) AS rank FROM s)
SELECT company, CAST(rank AS INTEGER) AS rank, product, CAST(score AS BIGINT) AS score FROM r WHERE rank <= 5
