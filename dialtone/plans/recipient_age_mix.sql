-- Lines and units per product and recipient age band.
SELECT product_sold,
       CASE WHEN age BETWEEN 18 AND 29 THEN '18-29' WHEN age BETWEEN 30 AND 44 THEN '30-44'
            WHEN age BETWEEN 45 AND 59 THEN '45-59' WHEN age BETWEEN 60 AND 90 THEN '60-90'
            ELSE 'unknown' END AS age_band,
       count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS units
FROM deal_lines GROUP BY 1, 2
