WITH everyone AS {customers}, by_tenure AS (
    SELECT * FROM everyone WHERE tenure BETWEEN 0 AND (SELECT quantile_cont(tenure, 0.99) FROM everyone)
), by_distance AS (
    SELECT * FROM by_tenure
    WHERE warehouse_to_home BETWEEN (SELECT quantile_cont(warehouse_to_home, 0.01) FROM by_tenure) AND 36
)
SELECT customer_id, churn, tenure, warehouse_to_home, cashback_amount
FROM by_distance
WHERE cashback_amount BETWEEN (SELECT quantile_cont(cashback_amount, 0.01) FROM by_distance)
    AND (SELECT quantile_cont(cashback_amount, 0.99) FROM by_distance)
