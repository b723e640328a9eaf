-- One row per agent: first activity and profile row, success rate and sales.
WITH a AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY area ASC NULLS LAST,
      calls_made ASC NULLS LAST, calls_successful ASC NULLS LAST) AS rn FROM agent_activity) WHERE rn = 1
), p AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY name ASC NULLS LAST,
      address ASC NULLS LAST, sales_amount ASC NULLS LAST) AS rn FROM agent_profiles) WHERE rn = 1
), s AS (
  SELECT caller_id AS id, count(*) AS deal_lines, CAST(sum(quantity) AS BIGINT) AS units,
         count(DISTINCT company) AS companies
  FROM deal_lines GROUP BY caller_id
)
SELECT coalesce(a.id, p.id) AS id, a.area, p.name, a.calls_made, a.calls_successful,
       CASE WHEN a.calls_successful IS NULL THEN NULL
            WHEN a.calls_made > 0 THEN round(a.calls_successful / a.calls_made * 100, 2)
            ELSE 0.0 END AS success_rate,
       p.sales_amount, coalesce(s.deal_lines, 0) AS deal_lines, s.units, coalesce(s.companies, 0) AS companies
FROM a FULL OUTER JOIN p ON a.id = p.id LEFT JOIN s ON s.id = coalesce(a.id, p.id)
