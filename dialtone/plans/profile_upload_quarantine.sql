-- Per upload line: accepted or not, and why not.
WITH t AS (
  SELECT change_id, regexp_replace(id, '^\s+|\s+$', '', 'g') AS id_t,
         regexp_replace(sales_amount, '^\s+|\s+$', '', 'g') AS amount_t
  FROM profile_updates
), r AS (
  SELECT change_id,
         CASE WHEN id_t IS NULL OR NOT regexp_full_match(id_t, '[0-9]+') OR TRY_CAST(id_t AS BIGINT) IS NULL THEN 'bad_id'
              WHEN amount_t IS NOT NULL AND amount_t <> ''
                   AND NOT (regexp_full_match(amount_t, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                            AND isfinite(TRY_CAST(amount_t AS DOUBLE))) THEN 'bad_amount'
         END AS reason
  FROM t
)
SELECT change_id, reason IS NULL AS accepted, reason FROM r
