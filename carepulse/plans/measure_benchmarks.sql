SELECT measure_id, end_date,
       CAST(count(DISTINCT facility_id) AS BIGINT) AS hospitals,
       CAST(count(*) AS BIGINT) AS "values",
       quantile_cont(score_numeric, 0.1) AS p10,
       quantile_cont(score_numeric, 0.5) AS p50,
       quantile_cont(score_numeric, 0.9) AS p90,
       avg(score_numeric) AS mean_score
FROM current_rows
WHERE score_numeric IS NOT NULL
GROUP BY measure_id, end_date
