, excess_rows AS (
  SELECT DISTINCT * FROM detail WHERE has_excess_readmissions AND facility_id IS NOT NULL
),
conditions AS (
  SELECT facility_id, measure_name,
         sum(number_of_discharges * (predicted_readmission_rate - expected_readmission_rate) / 100) AS excess
  FROM excess_rows GROUP BY facility_id, measure_name
)
SELECT facility_id, CAST(count(*) AS INTEGER) AS excess_conditions,
       CAST(count(*) - count(excess) AS INTEGER) AS unknown_conditions,
       sum(excess) AS excess_readmissions,
       first(measure_name ORDER BY round(excess, 9) DESC, measure_name) FILTER (WHERE excess IS NOT NULL) AS top_condition
FROM conditions
GROUP BY facility_id
