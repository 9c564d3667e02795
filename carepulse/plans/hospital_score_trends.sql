, points AS (
  SELECT facility_id, measure_id, score_numeric,
         date_diff('day', DATE '2000-01-01', end_day) / 365.25 AS years
  FROM current_rows
  WHERE score_numeric IS NOT NULL AND end_day IS NOT NULL AND measure_id <> 'EDV'
),
slopes AS (
  SELECT facility_id, measure_id, count(*) AS points,
         regr_slope(score_numeric, years)
           * CASE WHEN measure_id IN ('OP_18b', 'OP_18c', 'OP_22', 'OP_40', 'OP_3b', 'ED_2', 'PC_01', 'SAFE_OPI') THEN -1 ELSE 1 END AS gain
  FROM points
  GROUP BY facility_id, measure_id
  HAVING count(DISTINCT years) > 1
)
SELECT facility_id, measure_id, points, CASE WHEN abs(gain) <= 1e-9 THEN 0 ELSE gain END AS gain_per_year
FROM slopes
