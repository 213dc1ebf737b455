WITH everyone AS {customers}, modes AS (
    SELECT preferred_payment_mode,
        count(cashback_amount) AS group_count, coalesce(sum(cashback_amount), 0) AS group_sum,
        avg(cashback_amount) AS group_mean, stddev_samp(cashback_amount) AS group_std,
        min(cashback_amount) AS group_min, max(cashback_amount) AS group_max, median(cashback_amount) AS group_median
    FROM everyone GROUP BY ALL
)
SELECT * FROM (SELECT customer_id, preferred_payment_mode FROM everyone) LEFT JOIN modes USING (preferred_payment_mode)
