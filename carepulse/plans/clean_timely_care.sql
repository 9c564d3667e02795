SELECT CASE WHEN length(facility_id) < 6 THEN lpad(facility_id, 6, '0') ELSE facility_id END AS facility_id,
       facility_name, state, condition, measure_id, measure_name, score, sample, footnote, start_date, end_date,
       landed_at,
       CASE WHEN regexp_full_match(score, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
            THEN CAST(score AS DOUBLE) END AS score_numeric,
       CASE measure_id
         WHEN 'OP_18b' THEN 'ED Wait Time (median minutes)'
         WHEN 'OP_22' THEN 'ED Left Without Being Seen (%)'
         WHEN 'IMM_3' THEN 'Healthcare Workers Influenza Vaccination (%)'
         WHEN 'SEP_1' THEN 'Sepsis Bundle Compliance (%)'
         WHEN 'OP_23' THEN 'ED Head CT Results Within 45 Minutes (%)'
         WHEN 'EDV' THEN 'Emergency Department Volume'
       END AS measure_description,
       coalesce(measure_id IN ('OP_18b', 'OP_22', 'IMM_3', 'SEP_1', 'OP_23', 'EDV'), false) AS is_key_measure
FROM timely_effective_care
