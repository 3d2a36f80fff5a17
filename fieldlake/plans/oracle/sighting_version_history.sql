-- A copy starts a version if it is its key's first or differs from the copy before.
WITH copies AS (
    SELECT 'GBIF' AS data_source, gbif_id AS source_key, _load_id, lag(_load_id) OVER w IS NULL AS first,
        concat_ws(',',
        CASE WHEN basis_of_record IS DISTINCT FROM lag(basis_of_record) OVER w THEN 'basis_of_record' END,
        CASE WHEN coordinate_uncertainty_in_meters IS DISTINCT FROM lag(coordinate_uncertainty_in_meters) OVER w THEN 'coordinate_uncertainty_in_meters' END,
        CASE WHEN country_code IS DISTINCT FROM lag(country_code) OVER w THEN 'country_code' END,
        CASE WHEN county IS DISTINCT FROM lag(county) OVER w THEN 'county' END,
        CASE WHEN dataset_name IS DISTINCT FROM lag(dataset_name) OVER w THEN 'dataset_name' END,
        CASE WHEN day IS DISTINCT FROM lag(day) OVER w THEN 'day' END,
        CASE WHEN decimal_latitude IS DISTINCT FROM lag(decimal_latitude) OVER w THEN 'decimal_latitude' END,
        CASE WHEN decimal_longitude IS DISTINCT FROM lag(decimal_longitude) OVER w THEN 'decimal_longitude' END,
        CASE WHEN event_date IS DISTINCT FROM lag(event_date) OVER w THEN 'event_date' END,
        CASE WHEN individual_count IS DISTINCT FROM lag(individual_count) OVER w THEN 'individual_count' END,
        CASE WHEN iucn_red_list_category IS DISTINCT FROM lag(iucn_red_list_category) OVER w THEN 'iucn_red_list_category' END,
        CASE WHEN license IS DISTINCT FROM lag(license) OVER w THEN 'license' END,
        CASE WHEN locality IS DISTINCT FROM lag(locality) OVER w THEN 'locality' END,
        CASE WHEN month IS DISTINCT FROM lag(month) OVER w THEN 'month' END,
        CASE WHEN occurrence_id IS DISTINCT FROM lag(occurrence_id) OVER w THEN 'occurrence_id' END,
        CASE WHEN occurrence_remarks IS DISTINCT FROM lag(occurrence_remarks) OVER w THEN 'occurrence_remarks' END,
        CASE WHEN occurrence_status IS DISTINCT FROM lag(occurrence_status) OVER w THEN 'occurrence_status' END,
        CASE WHEN recorded_by IS DISTINCT FROM lag(recorded_by) OVER w THEN 'recorded_by' END,
        CASE WHEN scientific_name IS DISTINCT FROM lag(scientific_name) OVER w THEN 'scientific_name' END,
        CASE WHEN sex IS DISTINCT FROM lag(sex) OVER w THEN 'sex' END,
        CASE WHEN species IS DISTINCT FROM lag(species) OVER w THEN 'species' END,
        CASE WHEN state_province IS DISTINCT FROM lag(state_province) OVER w THEN 'state_province' END,
        CASE WHEN taxon_key IS DISTINCT FROM lag(taxon_key) OVER w THEN 'taxon_key' END,
        CASE WHEN year IS DISTINCT FROM lag(year) OVER w THEN 'year' END) AS changed
    FROM (SELECT DISTINCT * EXCLUDE (_loaded_at) FROM occurrence_bronze)
    WINDOW w AS (PARTITION BY gbif_id ORDER BY _load_id)
    UNION ALL
    SELECT 'eBird' AS data_source, sub_id AS source_key, _load_id, lag(_load_id) OVER w IS NULL AS first,
        concat_ws(',',
        CASE WHEN com_name IS DISTINCT FROM lag(com_name) OVER w THEN 'com_name' END,
        CASE WHEN how_many IS DISTINCT FROM lag(how_many) OVER w THEN 'how_many' END,
        CASE WHEN lat IS DISTINCT FROM lag(lat) OVER w THEN 'lat' END,
        CASE WHEN lng IS DISTINCT FROM lag(lng) OVER w THEN 'lng' END,
        CASE WHEN loc_id IS DISTINCT FROM lag(loc_id) OVER w THEN 'loc_id' END,
        CASE WHEN loc_name IS DISTINCT FROM lag(loc_name) OVER w THEN 'loc_name' END,
        CASE WHEN location_private IS DISTINCT FROM lag(location_private) OVER w THEN 'location_private' END,
        CASE WHEN obs_dt IS DISTINCT FROM lag(obs_dt) OVER w THEN 'obs_dt' END,
        CASE WHEN obs_reviewed IS DISTINCT FROM lag(obs_reviewed) OVER w THEN 'obs_reviewed' END,
        CASE WHEN obs_valid IS DISTINCT FROM lag(obs_valid) OVER w THEN 'obs_valid' END,
        CASE WHEN region_code IS DISTINCT FROM lag(region_code) OVER w THEN 'region_code' END,
        CASE WHEN sci_name IS DISTINCT FROM lag(sci_name) OVER w THEN 'sci_name' END,
        CASE WHEN species_code IS DISTINCT FROM lag(species_code) OVER w THEN 'species_code' END) AS changed
    FROM (SELECT DISTINCT * EXCLUDE (_loaded_at) FROM checklist_bronze)
    WINDOW w AS (PARTITION BY sub_id ORDER BY _load_id)
), numbered AS (
    SELECT *, sum(CASE WHEN first OR changed <> '' THEN 1 ELSE 0 END)
        OVER (PARTITION BY data_source, source_key ORDER BY _load_id) AS version
    FROM copies
), versions AS (
    SELECT data_source, source_key, CAST(version AS INTEGER) AS version, min(_load_id) AS valid_from, count(*) AS copies,
        CASE WHEN version = 1 THEN '' ELSE arg_min(changed, _load_id) END AS changed_columns
    FROM numbered GROUP BY data_source, source_key, version
)
SELECT data_source, source_key, version, valid_from,
    lead(valid_from) OVER (PARTITION BY data_source, source_key ORDER BY version) AS valid_to, copies, changed_columns
FROM versions
