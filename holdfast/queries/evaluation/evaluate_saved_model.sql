WITH subjects AS (SELECT DISTINCT * FROM {holdout}), score_log AS MATERIALIZED (
    SELECT 'saved' AS model_name, churn AS y_true, probability AS y_prob
    FROM holdout_shoppers JOIN (SELECT customer_id, probability FROM {scored}) USING (customer_id)
), judged AS (
    SELECT *, 0.3::DOUBLE AS threshold FROM {cases}
), ranking AS (
    SELECT model_name, sum(neg * (tp - pos / 2) / (positives * negatives)) AS roc_auc,
        sum(pos / positives * tp / (tp + fp)) AS average_precision
    FROM {levels} GROUP BY model_name
), losses AS (
    SELECT model_name, avg(pow(y_prob - y_true, 2)) AS brier,
        avg(-ln(least(greatest(if(y_true = 1, y_prob, 1 - y_prob), pow(2, -52)), 1 - pow(2, -52)))) AS log_loss
    FROM judged GROUP BY model_name
)
SELECT tp, fp, fn, tn, "precision", recall, f1, mcc, kappa, roc_auc, average_precision, brier, log_loss
FROM {confusion} JOIN ranking USING (model_name) JOIN losses USING (model_name)
