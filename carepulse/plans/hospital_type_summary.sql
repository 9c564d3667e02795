SELECT hospital_type,
       CAST(count(*) AS BIGINT) AS hospitals,
       CAST(count(star_rating) AS BIGINT) AS rated,
       avg(star_rating) AS avg_stars,
       avg(CAST(is_penalized AS DOUBLE)) AS penalty_share,
       avg(mspb_score) AS avg_mspb
FROM master
GROUP BY hospital_type
