-- Street, zip code and city of every Marketing agent, split from the address text.
WITH j AS (
  SELECT p.address,
         trim(string_split(p.address, ',')[1], ' ') AS p0,
         trim(string_split(p.address, ',')[2], ' ') AS p1,
         trim(string_split(p.address, ',')[3], ' ') AS p2,
         regexp_extract(p.address, '\d{4} \w{2}', 0) AS zip_code
  FROM agent_activity a JOIN agent_profiles p ON a.id = p.id
  WHERE a.area = 'Marketing'
)
SELECT CASE WHEN p0 = zip_code THEN 'UNKNOWN' ELSE p0 END AS street_and_house_no,
       zip_code,
       coalesce(p2, p1) AS city
FROM j
