SELECT hhs_region,
       CAST(count(*) AS BIGINT) AS hospital_count,
       round_even(sum(round(star_rating * 1e8)::BIGINT)::DOUBLE / count(star_rating) / 1e8, 2) AS avg_star_rating,
       avg(CAST(is_penalized AS DOUBLE)) AS pct_penalized,
       round_even(sum(round(mspb_score * 1e8)::BIGINT)::DOUBLE / count(mspb_score) / 1e8, 4) AS avg_mspb_score,
       coalesce(sum(total_discharges), 0.0) AS total_discharges,
       CAST(count(DISTINCT state) AS BIGINT) AS states
FROM master
WHERE hhs_region IS NOT NULL
GROUP BY hhs_region
