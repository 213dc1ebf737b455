WITH subjects AS {customers}, sums AS (
    SELECT customer_id, risk AS r,
        2 * order_count + 1.5 * hour_spend_on_app + 10 * satisfaction_score + 5 * number_of_device_registered AS e,
        2 * tenure + 3 * order_count + 10 * satisfaction_score - 5 * complain AS l
    FROM {segmented}
)
SELECT customer_id,
    100 * (e - min(e) OVER ()) / nullif(max(e) OVER () - min(e) OVER (), 0) AS engagement_score,
    100 * (r - min(r) OVER ()) / nullif(max(r) OVER () - min(r) OVER (), 0) AS churn_risk_score,
    100 * (l - min(l) OVER ()) / nullif(max(l) OVER () - min(l) OVER (), 0) AS loyalty_score
FROM sums
