WITH histories AS (
    SELECT customer_id, count(y_prob) AS customer_count, avg(y_prob) AS customer_mean, max(y_prob) AS customer_max,
        median(y_prob) AS customer_median
    FROM score_log GROUP BY customer_id
)
SELECT score_id, customer_id, customer_count, customer_mean, customer_max, customer_median,
    if(y_prob IS NULL, NULL, (rank() OVER upwards + count(*) OVER upwards) / 2)
        / count(y_prob) OVER (PARTITION BY model_name) AS model_percentile_rank
FROM score_log LEFT JOIN histories USING (customer_id)
WINDOW upwards AS (PARTITION BY model_name ORDER BY y_prob NULLS LAST)
