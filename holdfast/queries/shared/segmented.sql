-- The rows of `subjects` with their lifecycle stage, value tier and raw risk.
SELECT *,
    CASE WHEN tenure < 3 THEN 1
         WHEN tenure >= 3 AND tenure < 12 AND order_count < 10 THEN 2
         WHEN tenure >= 12 AND order_count >= 10 AND day_since_last_order < 30 THEN 3
         WHEN day_since_last_order >= 30 AND day_since_last_order < 60 THEN 4
         WHEN day_since_last_order >= 60 THEN 5
         ELSE 6 END AS lifecycle_stage,
    CASE WHEN order_count >= 20 AND cashback_amount >= 200 THEN 3
         WHEN order_count >= 10 AND cashback_amount >= 100 THEN 2
         ELSE 1 END AS value_tier,
    2 * day_since_last_order + 15 * complain + 10 * (5 - satisfaction_score) + 0.5 * warehouse_to_home AS risk
FROM subjects
