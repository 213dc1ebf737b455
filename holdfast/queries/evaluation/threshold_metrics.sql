WITH judged AS (SELECT *, unnest([0.2, 0.3, 0.5]::DOUBLE[]) AS threshold FROM {cases})
SELECT * EXCLUDE (n, chance) FROM {confusion}
