SELECT state, CAST(count(DISTINCT facility_id) AS BIGINT) AS hospitals,
       avg(score_numeric) AS mean_minutes, median(score_numeric) AS median_minutes, max(score_numeric) AS max_minutes
FROM current_rows
WHERE measure_id = 'OP_18b' AND score_numeric IS NOT NULL
  AND end_day = (SELECT max(end_day) FROM current_rows WHERE measure_id = 'OP_18b')
GROUP BY state
