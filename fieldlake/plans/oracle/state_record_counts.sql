SELECT state, CAST(count(*) AS BIGINT) AS records FROM {{silver_occurrences}} GROUP BY state
