WITH placed AS (
    SELECT *,
        row_number() OVER (PARTITION BY run_id, fold, method_name ORDER BY importance DESC, feature) AS place,
        (count(DISTINCT method_name) OVER (PARTITION BY run_id, fold))::INT AS method_count
    FROM importance_log WHERE importance IS NOT NULL
)
SELECT run_id, fold, feature, count(*)::INT AS votes, method_count, votes = method_count AS in_intersection
FROM placed WHERE place <= 50 AND importance >= 0.001
GROUP BY run_id, fold, feature, method_count
