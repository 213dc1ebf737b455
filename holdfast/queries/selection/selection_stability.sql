SELECT run_id, feature, fold_count, (count(*) FILTER (place <= 50))::INT AS selected_count,
    selected_count / fold_count AS stability, stability >= 0.7 AS stable
FROM (SELECT *, (count(DISTINCT fold) OVER (PARTITION BY run_id))::INT AS fold_count FROM {fused})
GROUP BY run_id, feature, fold_count
