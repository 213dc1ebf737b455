WITH subjects AS MATERIALIZED (
    SELECT *, NULL AS row_no FROM shoppers UNION ALL SELECT *, row_number() OVER () FROM holdout_shoppers
), cells AS {texts}, counts AS (
    SELECT feature, level, row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, level) AS place,
        count(*) OVER (PARTITION BY feature) > 10 AS has_pool
    FROM cells WHERE row_no IS NULL AND level IS NOT NULL GROUP BY feature, level
), kept AS (
    SELECT feature, level, row_number() OVER (PARTITION BY feature ORDER BY level) - 2 AS slot
    FROM counts WHERE place <= 9 OR NOT has_pool
), encoded AS (
    SELECT customer_id,
        map(list(feature), list(nullif(coalesce(slot, if(has_pool AND level IS NOT NULL, 8, NULL)), -1)::INT)) AS s
    FROM cells LEFT JOIN kept USING (feature, level)
    LEFT JOIN (SELECT DISTINCT feature, has_pool FROM counts) USING (feature)
    WHERE row_no IS NOT NULL GROUP BY row_no, customer_id
)
SELECT customer_id,
    s['preferred_login_device'] AS preferred_login_device_slot,
    s['preferred_payment_mode'] AS preferred_payment_mode_slot,
    s['gender'] AS gender_slot,
    s['prefered_order_cat'] AS prefered_order_cat_slot,
    s['marital_status'] AS marital_status_slot
FROM encoded
