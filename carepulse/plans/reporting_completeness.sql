WITH rows AS (
  SELECT CASE WHEN length(facility_id) < 6 THEN lpad(facility_id, 6, '0') ELSE facility_id END AS facility_id,
         measure_id, end_date,
         coalesce(regexp_full_match(score, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)'), false) AS scored
  FROM timely_effective_care
)
SELECT facility_id, measure_id,
       CAST((SELECT count(DISTINCT end_date) FROM timely_effective_care) AS INTEGER) AS periods_total,
       CAST(count(DISTINCT end_date) AS INTEGER) AS periods_reported,
       CAST(count(DISTINCT end_date) FILTER (WHERE scored) AS INTEGER) AS periods_scored,
       CAST((SELECT count(DISTINCT end_date) FROM timely_effective_care) - count(DISTINCT end_date) AS INTEGER)
         AS missing_periods
FROM rows
GROUP BY facility_id, measure_id
