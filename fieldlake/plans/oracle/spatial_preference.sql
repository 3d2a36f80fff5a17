WITH counts AS (
    SELECT bird, approached_first AS approach_direction, CAST(count(*) AS BIGINT) AS approach_count
    FROM {{silver_interaction}} WHERE bird IS NOT NULL AND approached_first IS NOT NULL GROUP BY ALL
), stats AS (
    SELECT bird, sum(approach_count) AS total, count(*) AS k, max(approach_count) AS top
    FROM counts GROUP BY bird
)
SELECT c.bird, c.approach_direction, c.approach_count, CAST(s.total AS BIGINT) AS total_bird_interactions,
    CAST(s.k AS BIGINT) AS unique_directions_used,
    floor((c.approach_count * 20000 + s.total) / (2 * s.total)) / 10000.0 AS approach_rate,
    floor((20000 + s.k) / (2 * s.k)) / 10000.0 AS random_chance_threshold,
    c.approach_count = s.top AS is_primary_bias,
    CAST(c.approach_count AS DOUBLE) / CAST(s.total AS DOUBLE) > 1.5 / CAST(s.k AS DOUBLE) AS has_significant_preference
FROM counts c JOIN stats s USING (bird)
