WITH
listed AS (
  SELECT DISTINCT
         CASE WHEN length(facility_id) < 6 THEN lpad(facility_id, 6, '0') ELSE facility_id END AS facility_id,
         nullif(trim(regexp_replace(translate(lower(hospital_name), 'àáâãäåçèéêëìíîïñòóôõöùúûüýÿ',
                                              'aaaaaaceeeeiiiinooooouuuuyy'), '[^a-z0-9]+', ' ', 'g')), '') AS norm_name,
         upper(trim(state)) AS norm_state
  FROM hospital_general_info
),
listed_ids AS (
  SELECT DISTINCT facility_id FROM listed WHERE facility_id IS NOT NULL
),
by_name AS (
  SELECT norm_name, norm_state, count(DISTINCT facility_id) AS ids, min(facility_id) AS name_match
  FROM listed
  WHERE facility_id IS NOT NULL AND norm_name IS NOT NULL AND norm_state IS NOT NULL
  GROUP BY norm_name, norm_state
),
records AS (
  SELECT 'readmissions' AS dataset, facility_id, facility_name AS name, state FROM readmissions
  UNION ALL SELECT 'timely_effective_care', facility_id, facility_name, state FROM timely_effective_care
  UNION ALL SELECT 'medicare_spending', facility_id, facility_name, state FROM medicare_spending
  UNION ALL SELECT 'complications_deaths', facility_id, facility_name, state FROM complications_deaths
  UNION ALL SELECT 'hospital_info_updates', facility_id, hospital_name, state FROM hospital_info_updates
),
signatures AS (
  SELECT dataset, facility_id AS source_id,
         nullif(trim(regexp_replace(translate(lower(name), 'àáâãäåçèéêëìíîïñòóôõöùúûüýÿ',
                                              'aaaaaaceeeeiiiinooooouuuuyy'), '[^a-z0-9]+', ' ', 'g')), '') AS norm_name,
         upper(trim(state)) AS norm_state,
         CAST(count(*) AS BIGINT) AS rows
  FROM records
  GROUP BY ALL
)
SELECT s.dataset, s.source_id,
       CASE WHEN length(s.source_id) < 6 THEN lpad(s.source_id, 6, '0') ELSE s.source_id END AS padded_id,
       s.norm_name, s.norm_state,
       CASE WHEN l.facility_id IS NOT NULL THEN l.facility_id WHEN b.ids = 1 THEN b.name_match END AS linked_facility_id,
       CASE WHEN l.facility_id IS NOT NULL THEN 'id' WHEN b.ids = 1 THEN 'name_state'
            WHEN b.ids > 1 THEN 'ambiguous' ELSE 'unlinked' END AS method,
       s.rows
FROM signatures s
LEFT JOIN listed_ids l
  ON l.facility_id = CASE WHEN length(s.source_id) < 6 THEN lpad(s.source_id, 6, '0') ELSE s.source_id END
LEFT JOIN by_name b ON s.norm_name = b.norm_name AND s.norm_state = b.norm_state
