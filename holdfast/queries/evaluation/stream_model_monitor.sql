SELECT model_name, scored_at::DATE AS score_date, count(*) AS row_count, count(*) - count(y_prob) AS unscored,
    count(*) FILTER (y_prob >= 0.2) AS flagged, avg(y_prob) AS mean_prob,
    count(*) FILTER (y_true = 1 AND y_prob >= 0.2) AS tp, count(*) FILTER (y_true = 0 AND y_prob >= 0.2) AS fp,
    count(*) FILTER (y_true = 1 AND y_prob < 0.2) AS fn, count(*) FILTER (y_true = 0 AND y_prob < 0.2) AS tn,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision", coalesce(tp / nullif(tp + fn, 0), 0) AS recall
FROM score_log GROUP BY model_name, score_date
