-- Both staged feeds unified under md5(source || '-' || sighting id).
SELECT md5(data_source || '-' || sighting_id) AS observation_id, sighting_id, scientific_name,
    latitude, longitude, geo_location, state, event_date, year, month, individual_count, sex,
    data_source, staged_at
FROM (
    SELECT sighting_id, scientific_name, latitude, longitude, geo_location, state, event_date, year,
        month, individual_count, sex, data_source, staged_at FROM {{stage_occurrences}}
    UNION ALL
    SELECT sighting_id, scientific_name, latitude, longitude, geo_location, state, event_date, year,
        month, individual_count, CAST(NULL AS VARCHAR) AS sex, data_source, staged_at
    FROM {{stage_checklists}}
)
