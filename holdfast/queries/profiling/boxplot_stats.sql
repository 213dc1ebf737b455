WITH subjects AS {customers}, cells AS {numbers}
SELECT feature, q1, median, q3,
    min(x) FILTER (x >= lower_bound) AS whisker_low, max(x) FILTER (x <= upper_bound) AS whisker_high,
    count(*) FILTER (x < lower_bound) AS below_count, count(*) FILTER (x > upper_bound) AS above_count
FROM cells JOIN {fences} USING (feature) GROUP BY ALL
