-- Each row of `subjects` once per text feature, nulls included.
SELECT *,
    unnest([
        'preferred_login_device', 'preferred_payment_mode', 'gender', 'prefered_order_cat', 'marital_status'
    ]) AS feature,
    unnest([preferred_login_device, preferred_payment_mode, gender, prefered_order_cat, marital_status]) AS level
FROM subjects
