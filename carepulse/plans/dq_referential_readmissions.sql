SELECT 'ref_integrity_hospital_master' AS "check", child_keys, orphan_keys,
       CASE WHEN child_keys = 0 THEN 0.0 ELSE orphan_keys * 100e0 / child_keys END AS orphan_pct,
       CASE WHEN (CASE WHEN child_keys = 0 THEN 0.0 ELSE orphan_keys * 100e0 / child_keys END) < 5 THEN 'PASS' ELSE 'WARN' END AS status
FROM (
  SELECT CAST(count(*) AS BIGINT) AS child_keys,
         CAST(count(*) FILTER (WHERE facility_id NOT IN (SELECT facility_id FROM master WHERE facility_id IS NOT NULL)) AS BIGINT) AS orphan_keys
  FROM (SELECT DISTINCT facility_id FROM detail WHERE facility_id IS NOT NULL) k
) c
