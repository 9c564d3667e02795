SELECT state, CAST(wait_rank AS INTEGER) AS wait_rank, facility_id, facility_name, score_numeric
FROM (
  SELECT *, row_number() OVER (PARTITION BY state ORDER BY score_numeric DESC, facility_id, start_date) AS wait_rank
  FROM current_rows
  WHERE measure_id = 'OP_18b' AND score_numeric IS NOT NULL AND state IS NOT NULL
    AND end_day = (SELECT max(end_day) FROM current_rows WHERE measure_id = 'OP_18b')
) ranked
WHERE wait_rank <= 5
