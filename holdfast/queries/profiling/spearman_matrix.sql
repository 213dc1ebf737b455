WITH subjects AS MATERIALIZED (
    SELECT *, row_number() OVER () AS row_no FROM {customers}
), cells AS (
    SELECT row_no, feature, x FROM {numbers} UNION ALL SELECT row_no, 'churn', churn FROM subjects
), pairs AS (
    SELECT a.feature AS column_a, b.feature AS column_b, a.x AS xa, b.x AS xb, xa + xb IS NOT NULL AS has_both
    FROM cells a JOIN cells b USING (row_no)
), ranks AS (
    SELECT *,
        rank() OVER (PARTITION BY column_a, column_b, has_both ORDER BY xa)
            + count(*) OVER (PARTITION BY column_a, column_b, has_both ORDER BY xa) AS twice_a,
        rank() OVER (PARTITION BY column_a, column_b, has_both ORDER BY xb)
            + count(*) OVER (PARTITION BY column_a, column_b, has_both ORDER BY xb) AS twice_b
    FROM pairs
)
SELECT column_a, column_b, count(*) FILTER (has_both) AS pair_count,
    nullif(corr(twice_a, twice_b) FILTER (has_both), 'NaN') AS spearman
FROM ranks GROUP BY ALL
