SELECT customer_id,
    order_count * cashback_amount AS order_value,
    order_count - coupon_used AS full_price_orders,
    number_of_device_registered::DOUBLE + number_of_address AS contact_points,
    if(order_amount_hike_from_last_year >= 0, pow(abs(order_amount_hike_from_last_year), 1.5), NULL) AS growth_power,
    sqrt(if(cashback_amount < 0, 0, cashback_amount)) AS cashback_root,
    ln(if(day_since_last_order > -1, 1 + day_since_last_order, NULL)) AS log_idle_days,
    coalesce(full_price_orders / nullif(order_count, 0), 0) AS full_price_share
FROM {customers}
