WITH subjects AS (
    SELECT * REPLACE (
        coalesce(tenure, median(tenure) OVER ()) AS tenure,
        coalesce(order_count, median(order_count) OVER ()) AS order_count,
        coalesce(day_since_last_order, median(day_since_last_order) OVER ()) AS day_since_last_order,
        coalesce(warehouse_to_home, median(warehouse_to_home) OVER ()) AS warehouse_to_home)
    FROM (SELECT DISTINCT * FROM {customers})
), rated AS (
    SELECT *, 100 * (risk - min(risk) OVER ()) / nullif(max(risk) OVER () - min(risk) OVER (), 0) AS score
    FROM {segmented}
)
SELECT lifecycle_stage, count(*) AS customers, count(churn) AS labelled, count(*) FILTER (churn = 1) AS churners,
    avg(churn) AS churn_rate, avg(score) AS mean_risk
FROM rated GROUP BY lifecycle_stage
