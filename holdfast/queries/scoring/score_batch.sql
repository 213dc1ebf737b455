WITH subjects AS (SELECT DISTINCT * FROM {customers}), both_models AS (
    SELECT customer_id, 'trees' AS model, margin FROM {scored}
    UNION ALL
    SELECT customer_id, 'linear', sum(effect) + (SELECT weight FROM linear_terms WHERE kind = 'intercept')
    FROM {effects} GROUP BY customer_id
)
SELECT *, 1 / (1 + exp(-margin)) AS probability,
    (probability >= 0.5)::INT AS prediction, (probability >= 0.2)::INT AS flagged
FROM both_models
