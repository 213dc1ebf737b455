WITH subjects AS {customers}
SELECT customer_id, lifecycle_stage, value_tier,
    if(coupon_used / if(order_count = 0, 1, order_count) > 0.7, 1, 0) AS price_sensitivity_flag,
    if(number_of_device_registered > 1, 1, 0) AS multi_device_user_flag,
    if(complain > 0 AND satisfaction_score < 3, 1, 0) AS complaint_unresolved_flag,
    if(day_since_last_order > 30, 1, 0) AS dormant_customer_flag,
    complaint_unresolved_flag * dormant_customer_flag AS at_risk_flag
FROM {segmented}
