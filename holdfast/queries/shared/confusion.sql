-- Confusion counts and metrics of the rows in `judged`, per model and threshold.
SELECT *,
    tp + fp + fn + tn AS n,
    (tp + tn) / n AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1,
    coalesce((tp * tn - fp * fn) / nullif(sqrt((tp + fp)::DOUBLE * (tp + fn) * (tn + fp) * (tn + fn)), 0), 0) AS mcc,
    ((tp + fp) * (tp + fn) + (tn + fn) * (tn + fp)) / (n * n) AS chance,
    (accuracy - chance) / nullif(1 - chance, 0) AS kappa
FROM (
    SELECT model_name, threshold,
        count(*) FILTER (y_true = 1 AND y_prob >= threshold) AS tp,
        count(*) FILTER (y_true = 0 AND y_prob >= threshold) AS fp,
        count(*) FILTER (y_true = 1 AND y_prob < threshold) AS fn,
        count(*) FILTER (y_true = 0 AND y_prob < threshold) AS tn
    FROM judged GROUP BY ALL
)
