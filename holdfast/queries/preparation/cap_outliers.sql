WITH subjects AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no FROM {customers}
), cells AS (
    SELECT * FROM {numbers} WHERE feature IN (SELECT column_name FROM (DESCRIBE shoppers) WHERE column_type = 'DOUBLE')
), bounds AS (
    SELECT feature,
        if(feature = 'cashback_amount', 60, quantile_cont(x, 0.01)) AS lo,
        if(feature = 'cashback_amount', 300, quantile_cont(x, 0.99)) AS hi
    FROM cells GROUP BY feature
), capped AS (
    SELECT customer_id, map(list(feature), list(y)) AS v, (count(*) FILTER (abs(x - y) > 1e-9))::INT AS capped_count
    FROM (SELECT *, CASE WHEN x < lo THEN lo WHEN x > hi THEN hi ELSE x END AS y FROM cells JOIN bounds USING (feature))
    GROUP BY row_no, customer_id
)
SELECT customer_id,
    v['tenure'] AS tenure,
    v['warehouse_to_home'] AS warehouse_to_home,
    v['hour_spend_on_app'] AS hour_spend_on_app,
    v['order_amount_hike_from_last_year'] AS order_amount_hike_from_last_year,
    v['coupon_used'] AS coupon_used,
    v['order_count'] AS order_count,
    v['day_since_last_order'] AS day_since_last_order,
    v['cashback_amount'] AS cashback_amount,
    capped_count
FROM capped
