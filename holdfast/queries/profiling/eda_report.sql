WITH subjects AS {customers}, cells AS (
    SELECT feature, x FROM {numbers}
    UNION ALL SELECT 'customer_id', customer_id FROM subjects
    UNION ALL SELECT 'churn', churn FROM subjects
), figures AS (
    SELECT feature AS column_name, 'numeric' AS column_role, count(*) AS row_count, count(*) - count(x) AS null_count,
        min(x) AS min_value, max(x) AS max_value, lower_bound, upper_bound,
        count(*) FILTER (x < lower_bound OR x > upper_bound) AS outlier_count
    FROM cells JOIN {fences} USING (feature) GROUP BY ALL
    UNION ALL BY NAME
    SELECT feature AS column_name, 'categorical' AS column_role, count(*) AS row_count,
        count(*) - count(level) AS null_count, count(DISTINCT level) AS distinct_count
    FROM {texts} GROUP BY ALL
)
SELECT column_name, column_no, column_role, row_count,
    row_count - (SELECT count(*) FROM (SELECT DISTINCT * FROM subjects)) AS duplicate_count,
    null_count, round_even(10000 * null_count / row_count, 0) / 100 AS null_pct,
    distinct_count, min_value, max_value, lower_bound, upper_bound, outlier_count
FROM figures
JOIN (SELECT column_name, (row_number() OVER ())::INT AS column_no FROM (DESCRIBE shoppers)) USING (column_name)
