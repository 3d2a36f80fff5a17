SELECT observation_id, CAST(count(*) AS BIGINT) AS occurrences
FROM {{fact_observations}} WHERE observation_id IS NOT NULL
GROUP BY observation_id HAVING count(*) > 1
