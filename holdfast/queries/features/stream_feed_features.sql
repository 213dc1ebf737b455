WITH subjects AS (
    SELECT * FROM {customers} UNION ALL BY NAME SELECT * FROM {feed}
), rated AS {segmented}, known AS (
    SELECT * FROM rated WHERE feed_id IS NULL
), modes AS (
    SELECT preferred_payment_mode, avg(cashback_amount) AS mean_cashback FROM known GROUP BY ALL
)
SELECT feed_id, customer_id,
    coalesce(tenure, (SELECT median(tenure) FROM known), 0) AS tenure_filled,
    coalesce((order_count - (SELECT avg(order_count) FROM known))
        / (SELECT nullif(stddev_samp(order_count), 0) FROM known), 0) AS order_count_zscore,
    coalesce(mean_cashback, 0) AS avg_cashback_by_payment_mode,
    coalesce(100 * (risk - (SELECT min(risk) FROM known))
        / (SELECT nullif(max(risk) - min(risk), 0) FROM known), 0) AS churn_risk_score
FROM rated LEFT JOIN modes USING (preferred_payment_mode)
WHERE feed_id IS NOT NULL
