-- Per country and day, the most calls in progress at one moment, counted at every start and midnight.
WITH c AS (
  SELECT DISTINCT call_id, country, epoch_us(called_at) AS s, epoch_us(called_at) + duration_s * 1000000 AS e
  FROM call_log WHERE duration_s > 0
), m AS (
  SELECT DISTINCT country, s AS t FROM c
  UNION
  SELECT country, unnest(range(s // 86400000000 + 1, (e - 1) // 86400000000 + 1)) * 86400000000 FROM c
), n AS (
  SELECT m.country, m.t, count(*) AS n FROM m JOIN c ON m.country IS NOT DISTINCT FROM c.country AND c.s <= m.t AND c.e > m.t
  GROUP BY 1, 2
), r AS (
  SELECT *, row_number() OVER (PARTITION BY country, t // 86400000000 ORDER BY n DESC, t) AS k FROM n
)
SELECT country, CAST(make_timestamp(t) AS DATE) AS day, n AS peak, make_timestamp(t) AS peak_at FROM r WHERE k = 1
