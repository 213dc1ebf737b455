-- The logged scores whose outcome is known.
SELECT * FROM score_log WHERE y_prob IS NOT NULL AND y_true IS NOT NULL
