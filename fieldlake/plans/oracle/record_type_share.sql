SELECT record_type, records,
    CAST(round_even(CAST(records AS DECIMAL(38,10)) * 100 / total, 0) AS INTEGER) AS percent
FROM (
    SELECT record_type, CAST(count(*) AS BIGINT) AS records, sum(count(*)) OVER () AS total
    FROM {{silver_occurrences}} GROUP BY record_type
)
