SELECT state, measure_id,
       CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE compared_to_national = 'Better Than the National Rate') AS BIGINT) AS better,
       CAST(count(*) FILTER (WHERE compared_to_national = 'No Different Than the National Rate') AS BIGINT) AS no_different,
       CAST(count(*) FILTER (WHERE compared_to_national = 'Worse Than the National Rate') AS BIGINT) AS worse,
       CAST(count(*) FILTER (WHERE compared_to_national = 'Number of Cases Too Small') AS BIGINT) AS too_small,
       CAST(count(*) FILTER (WHERE compared_to_national = 'Not Available') AS BIGINT) AS not_available,
       CAST(count(*) FILTER (WHERE compared_to_national IS NULL OR compared_to_national NOT IN (
         'Better Than the National Rate', 'No Different Than the National Rate', 'Worse Than the National Rate',
         'Number of Cases Too Small', 'Not Available')) AS BIGINT) AS other
FROM complications_deaths
GROUP BY state, measure_id
