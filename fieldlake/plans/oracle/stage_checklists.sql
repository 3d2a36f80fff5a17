-- Silver checklists in the shared sighting vocabulary.
SELECT checklist_id AS sighting_id, location_id, location_name, scientific_name, common_name,
    species_code, latitude, longitude,
    CASE WHEN latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
         THEN 'POINT(' || CAST(CAST(longitude AS DECIMAL(9,6)) AS VARCHAR) || ' '
              || CAST(CAST(latitude AS DECIMAL(9,6)) AS VARCHAR) || ')' END AS geo_location,
    state, event_date, year, month, CAST(count AS BIGINT) AS individual_count, is_valid,
    is_reviewed, location_private, 'eBird' AS data_source,
    TIMESTAMPTZ '2026-05-02 00:00:00+00' AS staged_at
FROM {{silver_checklists}}
