SELECT data_source, CAST(count(*) AS BIGINT) AS rows
FROM {{fact_observations}} WHERE data_source IS NOT NULL AND data_source NOT IN ('GBIF', 'eBird')
GROUP BY data_source
