SELECT customer_id, churn,
    count(*) OVER () / (count(DISTINCT churn) OVER () * count(*) OVER (PARTITION BY churn)) AS weight
FROM (SELECT DISTINCT customer_id, churn FROM shoppers WHERE churn IS NOT NULL)
