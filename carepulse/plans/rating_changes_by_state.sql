SELECT c.state,
       CAST(count(*) AS BIGINT) AS compared,
       CAST(count(*) FILTER (WHERE CAST(c.hospital_overall_rating AS DOUBLE) > CAST(b.hospital_overall_rating AS DOUBLE)) AS BIGINT) AS improved,
       CAST(count(*) FILTER (WHERE CAST(c.hospital_overall_rating AS DOUBLE) < CAST(b.hospital_overall_rating AS DOUBLE)) AS BIGINT) AS worsened,
       CAST(count(*) FILTER (WHERE CAST(c.hospital_overall_rating AS DOUBLE) = CAST(b.hospital_overall_rating AS DOUBLE)) AS BIGINT) AS unchanged
FROM current_listing c JOIN base b ON c.facility_id = b.facility_id
WHERE regexp_full_match(c.hospital_overall_rating, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
  AND regexp_full_match(b.hospital_overall_rating, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
GROUP BY c.state
