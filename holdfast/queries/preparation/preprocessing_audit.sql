WITH subjects AS {customers}, per_feature AS (
    SELECT count(*) AS n, count(*) - count(x) AS number_nulls,
        if(count(x) > 0 AND feature <> 'cashback_amount'
            AND feature IN (SELECT column_name FROM (DESCRIBE shoppers) WHERE column_type = 'DOUBLE'),
            count(*) - count(x), 0) AS filled,
        count(*) FILTER (feature = 'cashback_amount' AND x NOT BETWEEN 60 AND 300) AS clipped
    FROM {numbers} GROUP BY feature
    UNION ALL BY NAME
    SELECT count(*) - count(level) AS text_nulls, greatest(count(DISTINCT level) - 1, 0) AS dummies
    FROM {texts} GROUP BY feature
), totals AS (
    SELECT max(n) AS n, sum(COLUMNS(* EXCLUDE n))::BIGINT FROM per_feature
)
SELECT unnest([1, 2, 3, 4, 5, 6]) AS step_no,
    unnest(['validate', 'drop_columns', 'impute', 'outliers', 'encode', 'scale']) AS step_name,
    n AS row_count,
    unnest([19, 18, 18, 18, 13 + dummies, 13 + dummies])::INT AS column_count,
    number_nulls + unnest([text_nulls, text_nulls, text_nulls - filled, text_nulls - filled, -filled, -filled])
        AS null_cells,
    unnest([0, 0, filled, clipped, 0, 0]) AS repaired_cells
FROM totals
