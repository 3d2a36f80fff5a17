WITH seen AS (
    SELECT latitude, longitude, event_date FROM {{silver_occurrences}} WHERE status IS DISTINCT FROM 'ABSENT'
    UNION ALL
    SELECT latitude, longitude, event_date FROM {{silver_checklists}}
), cells AS (
    SELECT CAST(floor(latitude) AS INTEGER) AS lat_cell,
        CAST(CASE WHEN longitude = 180 THEN -180 ELSE floor(longitude) END AS INTEGER) AS lng_cell,
        count(*) AS sightings, min(year(event_date)) AS first_year, max(year(event_date)) AS last_year,
        count(DISTINCT year(event_date)) AS years_occupied
    FROM seen
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)
    GROUP BY ALL
)
SELECT *, CASE
    WHEN first_year = (SELECT min(first_year) FROM cells) THEN 'core'
    WHEN EXISTS (SELECT 1 FROM cells b WHERE abs(b.lat_cell - a.lat_cell) <= 1
                 AND abs(b.lng_cell - a.lng_cell) IN (0, 1, 359) AND b.first_year < a.first_year) THEN 'spread'
    ELSE 'jump' END AS arrival
FROM cells a
