WITH judged AS (SELECT *, unnest([0.3, 0.4, 0.5, 0.6, 0.7]::DOUBLE[]) AS threshold FROM {cases})
SELECT model_name, threshold, fn, fp, 100 * fn + 10 * fp AS cost, accuracy, "precision", recall, f1,
    row_number() OVER (PARTITION BY model_name ORDER BY cost, threshold) = 1 AS is_cheapest
FROM {confusion}
