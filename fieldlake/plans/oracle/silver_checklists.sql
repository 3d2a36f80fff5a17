-- Silver checklists: the latest copy per sub_id, kept when it has coordinates
-- and obs_dt starts with a valid YYYY-MM-DD date.
WITH latest AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY sub_id ORDER BY _load_id DESC) AS rn
        FROM checklist_bronze
    ) WHERE rn = 1
), parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(substr(obs_dt, 1, 10), '\d{4}-\d{2}-\d{2}')
             THEN try_strptime(substr(obs_dt, 1, 10), '%Y-%m-%d')::DATE END AS ev
    FROM latest
)
SELECT sub_id AS checklist_id, loc_id AS location_id, loc_name AS location_name,
    lat AS latitude, lng AS longitude, ev AS event_date,
    coalesce(CAST(how_many AS INTEGER), 1) AS count, obs_valid AS is_valid,
    obs_reviewed AS is_reviewed, location_private, species_code, com_name AS common_name,
    sci_name AS scientific_name, region_code AS state,
    CAST(year(ev) AS INTEGER) AS year, CAST(month(ev) AS INTEGER) AS month
FROM parsed
WHERE lat IS NOT NULL AND NOT isnan(lat) AND lng IS NOT NULL AND NOT isnan(lng) AND ev IS NOT NULL
