WITH subjects AS (
    SELECT *, (y_prob >= 0.2)::INT <> y_true AS wrong
    FROM {cases} JOIN (SELECT DISTINCT * FROM {customers}) USING (customer_id)
)
SELECT model_name, feature,
    avg(x) FILTER (wrong) AS mean_wrong, median(x) FILTER (wrong) AS median_wrong,
    avg(x) FILTER (NOT wrong) AS mean_right, median(x) FILTER (NOT wrong) AS median_right,
    nullif(corr(x, wrong::INT), 'NaN') AS error_correlation
FROM {numbers} GROUP BY ALL
