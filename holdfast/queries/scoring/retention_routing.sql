WITH subjects AS (SELECT DISTINCT * FROM {customers}), flagged AS (
    SELECT customer_id, probability, value_tier,
        list_distinct([
            if(day_since_last_order >= 30 AND day_since_last_order < 60, 're_engage', NULL),
            if(day_since_last_order >= 60, 'win_back', NULL),
            if(complain > 0 AND satisfaction_score < 3, 'service_recovery', NULL),
            if(coupon_used / if(order_count = 0, 1, order_count) > 0.7, 'loyalty_offer', NULL)]) AS actions
    FROM {segmented} JOIN (SELECT customer_id, probability FROM {scored}) USING (customer_id)
    WHERE probability >= 0.2
)
SELECT customer_id, unnest(if(len(actions) = 0, ['general'], actions)) AS action, probability, value_tier FROM flagged
