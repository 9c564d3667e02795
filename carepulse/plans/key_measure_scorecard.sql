, latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY facility_id, measure_id
                                 ORDER BY end_day DESC NULLS LAST,
                                          CASE WHEN regexp_full_match(start_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(start_date, '%m/%d/%Y') END DESC NULLS LAST,
                                          start_date DESC NULLS LAST) AS k
    FROM current_rows
    WHERE measure_id IN ('OP_18b', 'OP_22', 'IMM_3', 'SEP_1', 'OP_23', 'EDV')
  ) r WHERE k = 1
),
listed AS (
  SELECT DISTINCT CASE WHEN length(facility_id) < 6 THEN lpad(facility_id, 6, '0') ELSE facility_id END AS facility_id
  FROM hospital_general_info
  WHERE facility_id IS NOT NULL
)
SELECT l.facility_id,
       max(score_numeric) FILTER (WHERE measure_id = 'OP_18b') AS op_18b,
       max(score_numeric) FILTER (WHERE measure_id = 'OP_22') AS op_22,
       max(score_numeric) FILTER (WHERE measure_id = 'IMM_3') AS imm_3,
       max(score_numeric) FILTER (WHERE measure_id = 'SEP_1') AS sep_1,
       max(score_numeric) FILTER (WHERE measure_id = 'OP_23') AS op_23,
       max(score) FILTER (WHERE measure_id = 'EDV') AS edv
FROM listed l LEFT JOIN latest t ON l.facility_id = t.facility_id
GROUP BY l.facility_id
