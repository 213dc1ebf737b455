WITH subjects AS (
    SELECT * FROM {cases} JOIN (SELECT DISTINCT * FROM {customers}) USING (customer_id)
), counts AS (
    SELECT model_name, feature, level AS segment, count(*) AS case_count,
        count(*) FILTER ((y_prob >= 0.2)::INT <> y_true) AS error_count
    FROM {texts} WHERE feature IN ('marital_status', 'prefered_order_cat') AND level IS NOT NULL GROUP BY ALL
)
SELECT *, error_count / case_count AS error_rate,
    100 * error_count / sum(case_count) OVER (PARTITION BY model_name, feature) AS error_pct,
    100 * (case_count - error_count) / sum(case_count) OVER (PARTITION BY model_name, feature) AS correct_pct
FROM counts
