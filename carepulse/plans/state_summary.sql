SELECT state,
       CAST(count(*) AS BIGINT) AS hospital_count,
       round_even(sum(round(star_rating * 1e8)::BIGINT)::DOUBLE / count(star_rating) / 1e8, 2) AS avg_star_rating,
       median(star_rating) AS median_star_rating,
       avg(CAST(is_penalized AS DOUBLE)) AS pct_penalized,
       avg(readmission_rate) AS avg_readmission_rate,
       round_even(sum(round(mspb_score * 1e8)::BIGINT)::DOUBLE / count(mspb_score) / 1e8, 4) AS avg_mspb_score,
       coalesce(sum(total_discharges), 0.0) AS total_discharges,
       round_even(count(*) FILTER (WHERE ownership_category = 'Non-Profit') / count(*), 4) AS pct_nonprofit,
       round_even(count(*) FILTER (WHERE ownership_category = 'For-Profit') / count(*), 4) AS pct_forprofit,
       round_even(count(*) FILTER (WHERE ownership_category = 'Government') / count(*), 4) AS pct_government,
       any_value(hhs_region) AS hhs_region
FROM master
WHERE state IS NOT NULL
GROUP BY state
