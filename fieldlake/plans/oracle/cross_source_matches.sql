-- Every pair of one day is measured, by the spherical law of haversines.
WITH pairs AS (
    SELECT c.checklist_id, c.event_date, o.gbif_id,
        2 * 6371 * asin(sqrt(least(1, sin(radians(o.latitude - c.latitude) / 2) ** 2
            + cos(radians(c.latitude)) * cos(radians(o.latitude)) * sin(radians(o.longitude - c.longitude) / 2) ** 2))) AS km
    FROM {{silver_checklists}} c JOIN {{silver_occurrences}} o ON c.event_date = o.event_date
    WHERE o.day IS NOT NULL AND o.status IS DISTINCT FROM 'ABSENT'
        AND c.latitude BETWEEN -90 AND 90 AND c.longitude BETWEEN -180 AND 180 AND NOT (c.latitude = 0 AND c.longitude = 0)
        AND o.latitude BETWEEN -90 AND 90 AND o.longitude BETWEEN -180 AND 180 AND NOT (o.latitude = 0 AND o.longitude = 0)
)
SELECT checklist_id, event_date, count(*) AS matches, arg_min(gbif_id, (km, gbif_id)) AS nearest_gbif_id,
    min(km) AS distance_km
FROM pairs WHERE km <= 5 GROUP BY checklist_id, event_date
