-- What each feature adds to the saved linear model's margin, for each customer in `subjects`.
SELECT customer_id, feature, coalesce(sum(weight * (x - center) / spread), 0) AS effect
FROM {numbers} LEFT JOIN linear_terms USING (feature) GROUP BY ALL
UNION ALL
SELECT customer_id, feature, sum(if(level = category, weight, 0))
FROM {texts} LEFT JOIN linear_terms USING (feature) GROUP BY ALL
