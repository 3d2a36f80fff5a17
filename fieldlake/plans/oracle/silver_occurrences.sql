-- Silver occurrences: the latest copy per gbif_id, kept when its coordinates
-- and event date are present and valid.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY gbif_id ORDER BY _load_id DESC) AS rn
        FROM occurrence_bronze
    ) WHERE rn = 1
), parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(event_date, '(?s)(\d{4})(?:-(\d{2})(?:-(\d{2}))?)?(?:[T ].*)?')
             THEN try_strptime(
                 regexp_extract(event_date, '^(\d{4})', 1) || '-' ||
                 coalesce(nullif(regexp_extract(event_date, '^\d{4}-(\d{2})', 1), ''), '01') || '-' ||
                 coalesce(nullif(regexp_extract(event_date, '^\d{4}-\d{2}-(\d{2})', 1), ''), '01'),
                 '%Y-%m-%d')::DATE
        END AS ev
    FROM latest
)
SELECT
    try_cast(gbif_id AS BIGINT) AS gbif_id, occurrence_id, scientific_name, species,
    iucn_red_list_category AS iucn_category, decimal_latitude AS latitude,
    decimal_longitude AS longitude, coordinate_uncertainty_in_meters AS coordinate_uncertainty,
    state_province AS state, ev AS event_date, CAST(year AS INTEGER) AS year,
    CAST(month AS INTEGER) AS month, CAST(day AS INTEGER) AS day,
    coalesce(CAST(individual_count AS INTEGER), 1) AS count, occurrence_status AS status,
    basis_of_record AS record_type, sex, dataset_name AS source_dataset, recorded_by AS observer, license
FROM parsed
WHERE decimal_latitude IS NOT NULL AND NOT isnan(decimal_latitude)
  AND decimal_longitude IS NOT NULL AND NOT isnan(decimal_longitude)
  AND ev IS NOT NULL AND try_cast(gbif_id AS BIGINT) IS NOT NULL
