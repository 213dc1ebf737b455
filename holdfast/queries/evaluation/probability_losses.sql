SELECT model_name, count(*) AS case_count, avg(pow(y_prob - y_true, 2)) AS brier,
    avg(-ln(least(greatest(if(y_true = 1, y_prob, 1 - y_prob), pow(2, -52)), 1 - pow(2, -52)))) AS log_loss
FROM {cases} GROUP BY model_name
