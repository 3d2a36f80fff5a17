-- Percent rounded half to even on exact decimals.
SELECT location_private, checklists,
    CAST(round_even(CAST(checklists AS DECIMAL(38,10)) * 100 / total, 0) AS INTEGER) AS percent
FROM (
    SELECT location_private, CAST(count(*) AS BIGINT) AS checklists, sum(count(*)) OVER () AS total
    FROM {{silver_checklists}} GROUP BY location_private
)
