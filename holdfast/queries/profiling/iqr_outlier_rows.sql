WITH subjects AS {customers}, cells AS {numbers}
SELECT customer_id, feature, x AS feature_value, lower_bound, upper_bound
FROM cells JOIN {fences} USING (feature)
WHERE x < lower_bound OR x > upper_bound
