WITH subjects AS {customers}, number_modes AS (
    SELECT feature, first(x ORDER BY n DESC, x)::INT AS commonest
    FROM (SELECT feature, x, count(x) AS n FROM {numbers} GROUP BY ALL) GROUP BY feature
), text_modes AS (
    SELECT feature, first(level ORDER BY n DESC, level) AS commonest
    FROM (SELECT feature, level, count(level) AS n FROM {texts} GROUP BY ALL) GROUP BY feature
)
SELECT customer_id,
    coalesce(tenure, (SELECT median(tenure) FROM subjects)) AS tenure,
    coalesce(preferred_login_device,
        (SELECT commonest FROM text_modes WHERE feature = 'preferred_login_device')
    ) AS preferred_login_device,
    coalesce(city_tier, (SELECT commonest FROM number_modes WHERE feature = 'city_tier'), 0) AS city_tier,
    coalesce(warehouse_to_home, (SELECT median(warehouse_to_home) FROM subjects)) AS warehouse_to_home,
    coalesce(preferred_payment_mode,
        (SELECT commonest FROM text_modes WHERE feature = 'preferred_payment_mode')
    ) AS preferred_payment_mode,
    coalesce(gender, (SELECT commonest FROM text_modes WHERE feature = 'gender')) AS gender,
    coalesce(hour_spend_on_app, (SELECT avg(hour_spend_on_app) FROM subjects)) AS hour_spend_on_app,
    coalesce(number_of_device_registered,
        (SELECT commonest FROM number_modes WHERE feature = 'number_of_device_registered'), 0
    ) AS number_of_device_registered,
    coalesce(prefered_order_cat,
        (SELECT commonest FROM text_modes WHERE feature = 'prefered_order_cat')
    ) AS prefered_order_cat,
    coalesce(satisfaction_score,
        (SELECT commonest FROM number_modes WHERE feature = 'satisfaction_score'), 0
    ) AS satisfaction_score,
    coalesce(marital_status, (SELECT commonest FROM text_modes WHERE feature = 'marital_status')) AS marital_status,
    coalesce(number_of_address,
        (SELECT commonest FROM number_modes WHERE feature = 'number_of_address'), 0
    ) AS number_of_address,
    coalesce(complain, (SELECT commonest FROM number_modes WHERE feature = 'complain'), 0) AS complain,
    coalesce(order_amount_hike_from_last_year,
        (SELECT avg(order_amount_hike_from_last_year) FROM subjects)
    ) AS order_amount_hike_from_last_year,
    coalesce(coupon_used, 0) AS coupon_used,
    coalesce(order_count, (SELECT avg(order_count) FROM subjects)) AS order_count,
    coalesce(day_since_last_order, (SELECT median(day_since_last_order) FROM subjects)) AS day_since_last_order,
    coalesce(cashback_amount, (SELECT avg(cashback_amount) FROM subjects)) AS cashback_amount
FROM {holdout}
