WITH wrong AS (
    SELECT score_id, model_name, customer_id, y_true, (y_prob >= 0.2)::INT AS y_pred,
        greatest(y_prob, 1 - y_prob) AS confidence,
        CASE WHEN confidence >= 0.9 THEN 'high' WHEN confidence < 0.6 THEN 'low' ELSE 'middle' END AS band
    FROM {cases} WHERE y_pred <> y_true
)
SELECT * FROM wrong LEFT JOIN (SELECT DISTINCT * EXCLUDE churn FROM {customers}) USING (customer_id)
