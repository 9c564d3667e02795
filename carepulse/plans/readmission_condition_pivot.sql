SELECT facility_id, err_ami, err_hf, err_pn, err_copd, err_tha_tka, err_cabg,
       CAST((err_ami IS NOT NULL)::INT + (err_hf IS NOT NULL)::INT + (err_pn IS NOT NULL)::INT
            + (err_copd IS NOT NULL)::INT + (err_tha_tka IS NOT NULL)::INT + (err_cabg IS NOT NULL)::INT AS INTEGER)
         AS conditions_with_ratio
FROM (
  SELECT facility_id,
         avg(excess_readmission_ratio) FILTER (WHERE measure_name = 'AMI') AS err_ami,
         avg(excess_readmission_ratio) FILTER (WHERE measure_name = 'HF') AS err_hf,
         avg(excess_readmission_ratio) FILTER (WHERE measure_name = 'PN') AS err_pn,
         avg(excess_readmission_ratio) FILTER (WHERE measure_name = 'COPD') AS err_copd,
         avg(excess_readmission_ratio) FILTER (WHERE measure_name = 'THA/TKA') AS err_tha_tka,
         avg(excess_readmission_ratio) FILTER (WHERE measure_name = 'CABG') AS err_cabg
  FROM detail
  GROUP BY facility_id
) p
