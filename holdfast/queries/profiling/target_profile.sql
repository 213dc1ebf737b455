WITH subjects AS (
    SELECT * FROM {customers} WHERE churn IS NOT NULL
), ranged AS (
    SELECT *, min(x) OVER (PARTITION BY feature) AS lo, max(x) OVER (PARTITION BY feature) AS hi FROM {numbers}
), buckets AS (
    SELECT feature, churn, if(x IS NULL, 'missing', 'bin') AS kind,
        if(x IS NULL, '', if(hi = lo, 0, least(floor(((x - lo) * 10) / (hi - lo)), 9))::INT::VARCHAR) AS bucket
    FROM ranged
    UNION ALL
    SELECT feature, churn, if(level IS NULL, 'missing', 'level'), coalesce(level, '') FROM {texts}
)
SELECT feature, kind, bucket, count(*) AS row_count, sum(churn)::BIGINT AS churners, avg(churn) AS churn_rate
FROM buckets GROUP BY ALL
