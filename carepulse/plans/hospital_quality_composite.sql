, spread AS (
  SELECT kind, measure, avg(value) AS mean, stddev_pop(value) AS deviation, min(value) < max(value) AS differs
  FROM hospital_values GROUP BY kind, measure
),
scores AS (
  SELECT facility_id, kind,
         CASE WHEN NOT differs THEN 0
              WHEN kind <> 'timely' OR measure IN ('OP_18b', 'OP_18c', 'OP_22', 'OP_40', 'OP_3b', 'ED_2', 'PC_01', 'SAFE_OPI')
              THEN (mean - value) / deviation
              ELSE (value - mean) / deviation END AS z
  FROM hospital_values JOIN spread USING (kind, measure)
),
by_kind AS (
  SELECT facility_id, kind, avg(z) AS score, count(*) AS n FROM scores GROUP BY facility_id, kind
)
SELECT facility_id,
       max(score) FILTER (WHERE kind = 'mortality') AS mortality_score,
       max(score) FILTER (WHERE kind = 'safety') AS safety_score,
       max(score) FILTER (WHERE kind = 'readmission') AS readmission_score,
       max(score) FILTER (WHERE kind = 'timely') AS timely_score,
       avg(score) AS composite_score,
       CAST(coalesce(sum(n), 0) AS INTEGER) AS measures
FROM listed LEFT JOIN by_kind USING (facility_id)
GROUP BY facility_id
