-- Monthly trends per (year, month, source); the mean is exact and rounded
-- half away from zero through integer arithmetic.
SELECT year, month,
    CASE WHEN month BETWEEN 1 AND 12 THEN make_date(year, month, 1) END AS month_date,
    CASE WHEN month BETWEEN 1 AND 12 THEN strftime(make_date(year, month, 1), '%B') END AS month_name,
    CASE WHEN month BETWEEN 1 AND 12 THEN strftime(make_date(year, month, 1), '%b %Y') END AS month_label,
    data_source,
    CAST(count(DISTINCT sighting_id) AS BIGINT) AS unique_sightings,
    CAST(count(*) AS BIGINT) AS total_records,
    CAST(sum(individual_count) AS BIGINT) AS total_individuals,
    CASE WHEN count(individual_count) > 0 THEN
        CAST(sign(sum(individual_count)) * floor((abs(sum(individual_count)) * 200 + count(individual_count))
             / (2 * count(individual_count))) AS DOUBLE) / 100 END AS avg_flock_size,
    CAST(count(DISTINCT state) AS BIGINT) AS states_covered
FROM {{fact_observations}}
GROUP BY year, month, data_source
