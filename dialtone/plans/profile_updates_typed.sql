-- The profile upload with id and sales_amount typed; values that do not parse become NULL.
WITH t AS (
  SELECT *, regexp_replace(id, '^\s+|\s+$', '', 'g') AS id_t,
         regexp_replace(sales_amount, '^\s+|\s+$', '', 'g') AS amount_t
  FROM profile_updates
)
SELECT change_id,
       CASE WHEN regexp_full_match(id_t, '[0-9]+') THEN TRY_CAST(id_t AS BIGINT) END AS id,
       name, address,
       CASE WHEN regexp_full_match(amount_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(amount_t AS DOUBLE))
            THEN TRY_CAST(amount_t AS DOUBLE) END AS sales_amount,
       changed_at, uploaded_at
FROM t
