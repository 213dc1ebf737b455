WITH subjects AS (SELECT DISTINCT * FROM {customers})
SELECT customer_id, row_number() OVER (ORDER BY margin DESC, customer_id) AS risk_rank, probability
FROM {scored}
QUALIFY risk_rank <= (count(*) OVER () + 9) // 10
