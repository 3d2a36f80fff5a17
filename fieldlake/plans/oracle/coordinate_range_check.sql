-- Silver sightings off the globe or at (0, 0).
SELECT data_source, sighting_id, latitude, longitude,
    CASE WHEN NOT (latitude BETWEEN -90 AND 90) OR NOT (longitude BETWEEN -180 AND 180) THEN 'out_of_range'
         ELSE 'zero_point' END AS problem
FROM (
    SELECT 'GBIF' AS data_source, CAST(gbif_id AS VARCHAR) AS sighting_id, latitude, longitude
    FROM {{silver_occurrences}}
    UNION ALL
    SELECT 'eBird', checklist_id, latitude, longitude FROM {{silver_checklists}}
)
WHERE NOT (latitude BETWEEN -90 AND 90) OR NOT (longitude BETWEEN -180 AND 180)
   OR (latitude = 0 AND longitude = 0)
