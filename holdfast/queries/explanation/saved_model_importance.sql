WITH gains AS (
    SELECT column_name, count(gain)::INT AS split_count, coalesce(avg(gain), 0) AS mean_gain
    FROM (DESCRIBE SELECT * EXCLUDE (customer_id, churn) FROM shoppers)
    LEFT JOIN tree_nodes ON feature = column_name AND kind <> 'leaf' GROUP BY column_name
), inputs AS (
    SELECT 'trees' AS model, column_name AS input_name, split_count,
        coalesce(mean_gain / nullif(sum(mean_gain) OVER (), 0), 0) AS importance
    FROM gains
    UNION ALL
    SELECT 'linear', term, NULL, abs(weight) FROM linear_terms WHERE kind <> 'intercept'
)
SELECT *, (row_number() OVER (PARTITION BY model ORDER BY importance DESC, input_name))::INT AS place,
    place <= 10 AS in_top_ten
FROM inputs
