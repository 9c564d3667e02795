SELECT fiscal_year, measure_name,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT facility_id) AS BIGINT) AS hospitals,
       avg(excess_readmission_ratio) AS mean_err,
       avg(CAST(excess_readmission_ratio > 1.0 AS DOUBLE)) AS share_above_1,
       max(excess_readmission_ratio) AS max_err
FROM program_rows
WHERE excess_readmission_ratio IS NOT NULL
GROUP BY fiscal_year, measure_name
