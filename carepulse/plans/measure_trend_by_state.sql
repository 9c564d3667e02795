, cells AS (
  SELECT state, measure_id, end_date, any_value(end_day) AS end_day,
         CAST(count(DISTINCT facility_id) AS BIGINT) AS hospitals, avg(score_numeric) AS mean_score
  FROM current_rows
  WHERE score_numeric IS NOT NULL
  GROUP BY state, measure_id, end_date
)
SELECT state, measure_id, end_date, hospitals, mean_score,
       lag(mean_score) OVER (PARTITION BY state, measure_id ORDER BY end_day, end_date) AS prev_mean_score,
       mean_score - lag(mean_score) OVER (PARTITION BY state, measure_id ORDER BY end_day, end_date) AS change
FROM cells
