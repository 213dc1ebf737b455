WITH subjects AS {customers}, cells AS (
    SELECT feature, x FROM {numbers}
    UNION ALL SELECT 'customer_id', customer_id FROM subjects
    UNION ALL SELECT 'churn', churn FROM subjects
)
SELECT feature AS column_name, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
    quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM cells GROUP BY feature
UNION ALL BY NAME
SELECT feature AS column_name, sum(n)::BIGINT AS value_count, count(level) AS distinct_count,
    first(level ORDER BY n DESC, level) AS top_value, nullif(max(n), 0) AS top_count,
    list(level ORDER BY level)[1] AS example_1,
    list(level ORDER BY level)[2] AS example_2,
    list(level ORDER BY level)[3] AS example_3
FROM (SELECT feature, level, count(level) AS n FROM {texts} GROUP BY ALL) GROUP BY feature
