WITH subjects AS {customers}, shares AS (
    SELECT feature, level, count(*) / (SELECT count(*) FROM shoppers) AS share
    FROM {texts} WHERE level IS NOT NULL GROUP BY feature, level
)
SELECT *, variance > 0.01 AS kept
FROM (
    SELECT feature, var_pop(coalesce(x, 0)) AS variance FROM {numbers} GROUP BY feature
    UNION ALL
    SELECT feature || '_' || level, share * (1 - share) FROM shares
)
