-- The labelled customer table, with NaN read as null.
SELECT * REPLACE (
    if(isnan(tenure), NULL, tenure) AS tenure,
    if(isnan(warehouse_to_home), NULL, warehouse_to_home) AS warehouse_to_home,
    if(isnan(hour_spend_on_app), NULL, hour_spend_on_app) AS hour_spend_on_app,
    if(isnan(order_amount_hike_from_last_year), NULL, order_amount_hike_from_last_year)
        AS order_amount_hike_from_last_year,
    if(isnan(coupon_used), NULL, coupon_used) AS coupon_used,
    if(isnan(order_count), NULL, order_count) AS order_count,
    if(isnan(day_since_last_order), NULL, day_since_last_order) AS day_since_last_order,
    if(isnan(cashback_amount), NULL, cashback_amount) AS cashback_amount)
FROM shoppers
