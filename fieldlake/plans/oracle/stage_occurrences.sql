-- Silver occurrences in the shared sighting vocabulary.
SELECT CAST(gbif_id AS VARCHAR) AS sighting_id, occurrence_id, scientific_name, species, iucn_category,
    latitude, longitude,
    CASE WHEN latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
         THEN 'POINT(' || CAST(CAST(longitude AS DECIMAL(9,6)) AS VARCHAR) || ' '
              || CAST(CAST(latitude AS DECIMAL(9,6)) AS VARCHAR) || ')' END AS geo_location,
    coordinate_uncertainty, state, event_date, year, month, day,
    CAST(count AS BIGINT) AS individual_count, sex, status, record_type, 'GBIF' AS data_source,
    source_dataset, observer, license, TIMESTAMPTZ '2026-05-02 00:00:00+00' AS staged_at
FROM {{silver_occurrences}}
