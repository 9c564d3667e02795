SELECT facility_id, measure_id, start_date, end_date, score, sample, footnote, landed_at, score_numeric,
       versions, distinct_scores
FROM current_rows
