-- Each model's distinct scores, with the cases at or above each.
SELECT *,
    row_number() OVER downwards AS point_no,
    (sum(pos) OVER downwards)::BIGINT AS tp,
    (sum(neg) OVER downwards)::BIGINT AS fp,
    nullif(sum(pos) OVER (PARTITION BY model_name), 0) AS positives,
    nullif(sum(neg) OVER (PARTITION BY model_name), 0) AS negatives
FROM (SELECT model_name, y_prob, sum(y_true) AS pos, sum(1 - y_true) AS neg FROM {cases} GROUP BY ALL)
WINDOW downwards AS (PARTITION BY model_name ORDER BY y_prob DESC)
