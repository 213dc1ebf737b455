SELECT column_name, null_count, round_even(10000 * null_count / (SELECT count(*) FROM shoppers), 0) / 100 AS null_pct
FROM (SELECT count(*) - count(COLUMNS(*)) FROM {customers}) UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))
WHERE null_count > 0
