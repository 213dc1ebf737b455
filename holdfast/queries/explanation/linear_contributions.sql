WITH subjects AS (SELECT DISTINCT * FROM {holdout})
SELECT customer_id, feature, effect - avg(effect) OVER (PARTITION BY feature) AS contribution,
    (SELECT weight FROM linear_terms WHERE kind = 'intercept') + sum(effect) OVER () / (SELECT count(*) FROM subjects)
        AS base_value
FROM {effects}
