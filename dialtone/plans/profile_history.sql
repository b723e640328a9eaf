-- Every accepted profile change as a version valid until the agent's next change.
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
  SELECT * FROM a WHERE amount_t IS NULL OR amount_t = '' OR sales_amount IS NOT NULL
)
SELECT id, change_id, name, address, sales_amount, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY id ORDER BY changed_at, change_id) AS valid_to,
       lead(changed_at) OVER (PARTITION BY id ORDER BY changed_at, change_id) IS NULL AS is_current
FROM ok
