-- The profile table after applying the accepted upload lines, latest change per agent winning.
WITH t AS (
  SELECT change_id, changed_at, name, address,
         regexp_replace(id, '^\s+|\s+$', '', 'g') AS id_t,
         regexp_replace(sales_amount, '^\s+|\s+$', '', 'g') AS amount_t
  FROM profile_updates
), a AS (
  SELECT change_id, changed_at, name, address, TRY_CAST(id_t AS BIGINT) AS id,
         CASE WHEN regexp_full_match(amount_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                   AND isfinite(TRY_CAST(amount_t AS DOUBLE)) THEN TRY_CAST(amount_t AS DOUBLE) END AS sales_amount,
         amount_t
  FROM t
  WHERE regexp_full_match(id_t, '[0-9]+') AND TRY_CAST(id_t AS BIGINT) IS NOT NULL
), ok AS (
  SELECT * FROM a
  WHERE amount_t IS NULL OR amount_t = '' OR sales_amount IS NOT NULL
), w AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY changed_at DESC, change_id DESC) AS rn FROM ok
)
SELECT p.id, p.name, p.address, p.sales_amount, CAST(NULL AS BIGINT) AS last_change_id
FROM agent_profiles p WHERE p.id NOT IN (SELECT id FROM w)
UNION ALL
SELECT id, name, address, sales_amount, change_id FROM w WHERE rn = 1
