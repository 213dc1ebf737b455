WITH subjects AS (
    SELECT * FROM {feed} QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY as_of DESC, feed_id DESC) = 1
)
SELECT customer_id, feed_id, as_of::DATE AS as_of_date, probability, (probability >= 0.2)::INT AS flagged FROM {scored}
