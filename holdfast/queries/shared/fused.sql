-- Features ranked by their mean rank across importance methods, per run and fold.
SELECT *, (row_number() OVER (PARTITION BY run_id, fold ORDER BY avg_rank, feature))::INT AS place
FROM (
    SELECT run_id, fold, feature,
        max(r) FILTER (method_name = 'tree') AS tree_rank,
        max(r) FILTER (method_name = 'permutation') AS permutation_rank,
        max(r) FILTER (method_name = 'shap') AS shap_rank,
        avg(r) AS avg_rank
    FROM (
        SELECT *,
            rank() OVER (PARTITION BY run_id, fold, method_name ORDER BY importance DESC)
                + (count(*) OVER (PARTITION BY run_id, fold, method_name, importance) - 1) / 2 AS r
        FROM importance_log WHERE importance IS NOT NULL
    ) GROUP BY ALL
)
