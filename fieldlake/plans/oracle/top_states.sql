SELECT CAST(row_number() OVER (ORDER BY records DESC, state NULLS LAST) AS INTEGER) AS rank, state, records
FROM (SELECT state, CAST(count(*) AS BIGINT) AS records FROM {{silver_occurrences}} GROUP BY state)
ORDER BY records DESC, state NULLS LAST LIMIT 10
