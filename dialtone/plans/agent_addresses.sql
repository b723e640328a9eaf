-- Street, zip code and city of every agent profile row.
WITH j AS (
  SELECT id,
         trim(string_split(address, ',')[1], ' ') AS p0,
         trim(string_split(address, ',')[2], ' ') AS p1,
         trim(string_split(address, ',')[3], ' ') AS p2,
         regexp_extract(address, '\d{4} \w{2}', 0) AS zip_code
  FROM agent_profiles
)
SELECT id, CASE WHEN p0 = zip_code THEN 'UNKNOWN' ELSE p0 END AS street_and_house_no, zip_code, coalesce(p2, p1) AS city
FROM j
