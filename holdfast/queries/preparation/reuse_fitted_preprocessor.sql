WITH subjects AS MATERIALIZED (
    SELECT * FROM {customers} UNION ALL BY NAME SELECT *, row_number() OVER () AS row_no FROM {feed}
), repaired AS (
    SELECT row_no, feed_id, feature,
        CASE WHEN feature = 'cashback_amount' THEN CASE WHEN x < 60 THEN 60 WHEN x > 300 THEN 300 ELSE x END
             WHEN feature IN (SELECT column_name FROM (DESCRIBE shoppers) WHERE column_type = 'DOUBLE')
                 THEN coalesce(x, median(x) FILTER (row_no IS NULL) OVER (PARTITION BY feature))
             ELSE x END AS y
    FROM {numbers}
), moments AS (
    SELECT feature, avg(y) AS mean, if(min(y) = max(y), 1, stddev_pop(y)) AS std
    FROM repaired WHERE row_no IS NULL GROUP BY feature
), scaled AS (
    SELECT row_no, feed_id, map(list(feature), list((y - mean) / std)) AS v
    FROM repaired JOIN moments USING (feature) WHERE row_no IS NOT NULL GROUP BY row_no, feed_id
), cells AS {texts}, slots AS (
    SELECT feature, level, nullif(row_number() OVER (PARTITION BY feature ORDER BY level) - 2, -1)::INT AS slot
    FROM cells WHERE row_no IS NULL AND level IS NOT NULL GROUP BY feature, level
), encoded AS (
    SELECT row_no, map(list(feature), list(slot)) AS s
    FROM cells LEFT JOIN slots USING (feature, level) WHERE row_no IS NOT NULL GROUP BY row_no
)
SELECT feed_id,
    v['tenure'] AS tenure,
    v['city_tier'] AS city_tier,
    v['warehouse_to_home'] AS warehouse_to_home,
    v['hour_spend_on_app'] AS hour_spend_on_app,
    v['number_of_device_registered'] AS number_of_device_registered,
    v['satisfaction_score'] AS satisfaction_score,
    v['number_of_address'] AS number_of_address,
    v['complain'] AS complain,
    v['order_amount_hike_from_last_year'] AS order_amount_hike_from_last_year,
    v['coupon_used'] AS coupon_used,
    v['order_count'] AS order_count,
    v['day_since_last_order'] AS day_since_last_order,
    v['cashback_amount'] AS cashback_amount,
    s['preferred_login_device'] AS preferred_login_device_slot,
    s['preferred_payment_mode'] AS preferred_payment_mode_slot,
    s['gender'] AS gender_slot,
    s['prefered_order_cat'] AS prefered_order_cat_slot,
    s['marital_status'] AS marital_status_slot
FROM scaled JOIN encoded USING (row_no)
