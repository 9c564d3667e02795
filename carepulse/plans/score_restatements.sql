, first_rows AS (
  SELECT facility_id, measure_id, start_date, end_date, score AS first_score,
         CASE WHEN regexp_full_match(score, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(score AS DOUBLE) END AS first_number
  FROM timely
  QUALIFY row_number() OVER (PARTITION BY facility_id, measure_id, start_date, end_date
                             ORDER BY landed_at, score DESC NULLS LAST) = 1
)
SELECT measure_id, end_date, count(*) AS measurements,
       count(*) FILTER (WHERE c.score IS DISTINCT FROM f.first_score) AS restated,
       count(*) FILTER (WHERE score_numeric > first_number) AS raised,
       count(*) FILTER (WHERE score_numeric < first_number) AS lowered,
       count(*) FILTER (WHERE first_number IS NULL AND score_numeric IS NOT NULL) AS newly_scored,
       count(*) FILTER (WHERE first_number IS NOT NULL AND score_numeric IS NULL) AS withdrawn,
       avg(abs(score_numeric - first_number)) FILTER (WHERE score_numeric <> first_number) AS mean_abs_change
FROM current_rows c
JOIN first_rows f USING (facility_id, measure_id, start_date, end_date)
GROUP BY measure_id, end_date
