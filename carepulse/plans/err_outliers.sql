, rows AS (
  SELECT * FROM detail WHERE excess_readmission_ratio IS NOT NULL
),
stats AS (
  SELECT measure_name, avg(excess_readmission_ratio) AS m, stddev_pop(excess_readmission_ratio) AS s
  FROM rows GROUP BY measure_name
)
SELECT facility_id, measure_name, excess_readmission_ratio, z
FROM (
  SELECT r.facility_id, r.measure_name, r.excess_readmission_ratio, (r.excess_readmission_ratio - s.m) / s.s AS z
  FROM rows r JOIN stats s ON r.measure_name = s.measure_name
  WHERE s.s > 0
) scored
WHERE abs(z) >= 3
