SELECT facility_id, measure_id, start_date, score_numeric,
       CASE WHEN count(*) OVER (PARTITION BY measure_id) > 1
            THEN (rank() OVER (PARTITION BY measure_id ORDER BY score_numeric) - 1) * 1e0
                 / (count(*) OVER (PARTITION BY measure_id) - 1)
            ELSE 0.0 END AS pct_rank
FROM current_rows c
WHERE score_numeric IS NOT NULL
  AND end_day = (SELECT max(end_day) FROM current_rows l WHERE l.measure_id = c.measure_id)
