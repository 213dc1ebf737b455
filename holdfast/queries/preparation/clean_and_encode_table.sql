WITH filled AS (
    SELECT * REPLACE (
        coalesce(coupon_used, 0) AS coupon_used,
        coalesce(hour_spend_on_app, avg(hour_spend_on_app) OVER ()) AS hour_spend_on_app)
    FROM {customers}
)
SELECT customer_id, churn,
    coalesce(tenure, median(tenure) OVER ()) AS tenure,
    city_tier::DOUBLE AS city_tier,
    warehouse_to_home,
    hour_spend_on_app,
    number_of_device_registered::DOUBLE AS number_of_device_registered,
    satisfaction_score::DOUBLE AS satisfaction_score,
    number_of_address::DOUBLE AS number_of_address,
    complain::DOUBLE AS complain,
    coalesce(order_amount_hike_from_last_year, avg(order_amount_hike_from_last_year) OVER ())
        AS order_amount_hike_from_last_year,
    coupon_used,
    coalesce(order_count, avg(order_count) OVER ()) AS order_count,
    coalesce(day_since_last_order, median(day_since_last_order) OVER ()) AS day_since_last_order,
    cashback_amount,
    if(preferred_login_device IS NULL, NULL, dense_rank() OVER (ORDER BY preferred_login_device) - 1)::INT
        AS preferred_login_device_slot,
    if(preferred_payment_mode IS NULL, NULL, dense_rank() OVER (ORDER BY preferred_payment_mode) - 1)::INT
        AS preferred_payment_mode_slot,
    if(gender IS NULL, NULL, dense_rank() OVER (ORDER BY gender) - 1)::INT
        AS gender_slot,
    if(prefered_order_cat IS NULL, NULL, dense_rank() OVER (ORDER BY prefered_order_cat) - 1)::INT
        AS prefered_order_cat_slot,
    if(marital_status IS NULL, NULL, dense_rank() OVER (ORDER BY marital_status) - 1)::INT
        AS marital_status_slot
FROM filled WHERE warehouse_to_home <= 36
