-- Rows, individuals and exact mean flock size per (source, state, year, month).
SELECT data_source, state, year, month, CAST(count(*) AS BIGINT) AS records,
    CAST(sum(individual_count) AS BIGINT) AS individuals,
    CASE WHEN count(individual_count) > 0 THEN
        CAST(sign(sum(individual_count)) * floor((abs(sum(individual_count)) * 200 + count(individual_count))
             / (2 * count(individual_count))) AS DOUBLE) / 100 END AS avg_flock_size
FROM {{fact_observations}}
GROUP BY data_source, state, year, month
