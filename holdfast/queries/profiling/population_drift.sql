WITH subjects AS (
    SELECT * FROM {customers} UNION ALL BY NAME SELECT *, as_of::DATE AS feed_date FROM {feed}
), cells AS {numbers}, sorted AS (
    SELECT feature, list(x ORDER BY x) AS xs FROM cells WHERE feed_date IS NULL AND x IS NOT NULL GROUP BY feature
), cuts AS (
    SELECT feature, [xs[(k * len(xs) + 9) // 10] FOR k IN range(1, 10)] AS edges FROM sorted
), counts AS (
    SELECT feed_date, feature, bucket, count(*) AS n
    FROM (
        SELECT feed_date, feature,
            if(x IS NULL, 'null', coalesce(len([e FOR e IN edges IF e < x]), 0)::VARCHAR) AS bucket
        FROM cells LEFT JOIN cuts USING (feature)
        UNION ALL
        SELECT feed_date, feature, coalesce('level ' || level, 'null') FROM {texts}
    ) GROUP BY ALL
), days AS (
    SELECT feed_date, count(*) AS row_count FROM subjects WHERE feed_date IS NOT NULL GROUP BY feed_date
), expected AS (
    SELECT feature, bucket, greatest(sum(n) FILTER (feed_date IS NULL) / (SELECT count(*) FROM shoppers), 0.0001) AS e
    FROM counts GROUP BY feature, bucket
), shares AS (
    SELECT feed_date, feature, row_count, e, greatest(n / row_count, 0.0001) AS a
    FROM (SELECT *, unnest((SELECT list(feed_date) FROM days)) AS feed_date FROM expected)
    JOIN days USING (feed_date) LEFT JOIN counts USING (feed_date, feature, bucket)
)
SELECT feed_date, feature, row_count, sum((a - e) * ln(a / e)) AS psi FROM shares GROUP BY ALL
