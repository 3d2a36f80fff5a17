WITH r AS (SELECT * FROM {{_interaction_rows}} WHERE bird IS NOT NULL),
pairs AS (SELECT bird, approached_first, count(*) AS trials FROM r GROUP BY ALL),
tot AS (SELECT bird, count(*) AS total_trials, count(approached_first) AS known FROM r GROUP BY bird)
SELECT p.bird, p.approached_first, CAST(p.trials AS BIGINT) AS trials,
    CAST(round_even(CAST(p.trials AS DECIMAL(38,10)) * 100 / t.known, 1) AS DOUBLE) AS percent,
    CAST(t.total_trials AS BIGINT) AS total_trials
FROM pairs p JOIN tot t USING (bird) WHERE p.approached_first IS NOT NULL
