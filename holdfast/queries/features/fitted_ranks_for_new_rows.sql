WITH subjects AS MATERIALIZED (
    SELECT * FROM {customers} UNION ALL BY NAME SELECT *, row_number() OVER () AS row_no FROM {feed}
), cells AS (
    SELECT row_no, feed_id, feature, x, if(row_no IS NULL, x, NULL) AS known FROM {numbers}
), compared AS (
    SELECT *,
        count(known) OVER (PARTITION BY feature ORDER BY x) AS up_to,
        count(known) OVER (PARTITION BY feature, x) AS tied,
        count(known) OVER (PARTITION BY feature) AS n,
        avg(known) OVER (PARTITION BY feature) AS mean,
        stddev_samp(known) OVER (PARTITION BY feature) AS std
    FROM cells
), per_row AS (
    SELECT feed_id,
        map(list(feature), list(if(x IS NULL OR n = 0, NULL, least((up_to - tied + (tied + 1) / 2) / n, 1)))) AS r,
        map(list(feature), list(if(std > 0, (x - mean) / std, 0))) AS z
    FROM compared WHERE row_no IS NOT NULL GROUP BY row_no, feed_id
)
SELECT feed_id,
    r['tenure'] AS tenure_percentile_rank,
    r['order_count'] AS order_count_percentile_rank,
    r['cashback_amount'] AS cashback_amount_percentile_rank,
    r['hour_spend_on_app'] AS hour_spend_on_app_percentile_rank,
    r['day_since_last_order'] AS day_since_last_order_percentile_rank,
    z['tenure'] AS tenure_zscore,
    z['order_count'] AS order_count_zscore,
    z['satisfaction_score'] AS satisfaction_score_zscore,
    z['day_since_last_order'] AS day_since_last_order_zscore
FROM per_row
