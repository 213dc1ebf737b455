-- Each row of `subjects` once per numeric feature, nulls included.
SELECT *,
    unnest(range(1, 14)) AS feature_no,
    unnest([
        'tenure', 'city_tier', 'warehouse_to_home', 'hour_spend_on_app', 'number_of_device_registered',
        'satisfaction_score', 'number_of_address', 'complain', 'order_amount_hike_from_last_year',
        'coupon_used', 'order_count', 'day_since_last_order', 'cashback_amount']) AS feature,
    unnest([
        tenure, city_tier, warehouse_to_home, hour_spend_on_app, number_of_device_registered,
        satisfaction_score, number_of_address, complain, order_amount_hike_from_last_year,
        coupon_used, order_count, day_since_last_order, cashback_amount]::DOUBLE[]) AS x
FROM subjects
