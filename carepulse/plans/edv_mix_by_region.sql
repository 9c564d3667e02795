, kept AS (
  SELECT CASE
           WHEN state IN ('CT', 'ME', 'MA', 'NH', 'RI', 'VT') THEN 'Region 1'
           WHEN state IN ('NJ', 'NY', 'PR', 'VI') THEN 'Region 2'
           WHEN state IN ('DE', 'DC', 'MD', 'PA', 'VA', 'WV') THEN 'Region 3'
           WHEN state IN ('AL', 'FL', 'GA', 'KY', 'MS', 'NC', 'SC', 'TN') THEN 'Region 4'
           WHEN state IN ('IL', 'IN', 'MI', 'MN', 'OH', 'WI') THEN 'Region 5'
           WHEN state IN ('AR', 'LA', 'NM', 'OK', 'TX') THEN 'Region 6'
           WHEN state IN ('IA', 'KS', 'MO', 'NE') THEN 'Region 7'
           WHEN state IN ('CO', 'MT', 'ND', 'SD', 'UT', 'WY') THEN 'Region 8'
           WHEN state IN ('AZ', 'CA', 'HI', 'NV', 'GU', 'AS') THEN 'Region 9'
           WHEN state IN ('AK', 'ID', 'OR', 'WA') THEN 'Region 10'
         END AS hhs_region,
         score AS volume
  FROM current_rows
  WHERE measure_id = 'EDV' AND score IN ('low', 'medium', 'high', 'very high')
    AND end_day = (SELECT max(end_day) FROM current_rows WHERE measure_id = 'EDV')
)
SELECT hhs_region, volume, CAST(count(*) AS BIGINT) AS hospitals,
       count(*) * 1e0 / sum(count(*)) OVER (PARTITION BY hhs_region) AS share
FROM kept
GROUP BY hhs_region, volume
