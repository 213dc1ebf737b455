SELECT customer_id,
    CASE WHEN t < 0 THEN NULL WHEN t <= 3 THEN 'New' WHEN t <= 12 THEN 'Growing' WHEN t <= 24 THEN 'Mature'
         WHEN t <= 100 THEN 'Veteran' END AS tenure_segment,
    CASE WHEN o < 0 THEN NULL WHEN o <= 5 THEN 'Rare' WHEN o <= 15 THEN 'Occasional' WHEN o <= 30 THEN 'Frequent'
         WHEN o <= 1000 THEN 'Power' END AS order_frequency_tier,
    CASE WHEN s < 0 THEN NULL WHEN s <= 2 THEN 'Very Unsatisfied' WHEN s <= 3 THEN 'Unsatisfied'
         WHEN s <= 4 THEN 'Neutral' WHEN s <= 6 THEN 'Satisfied' END AS satisfaction_tier,
    CASE WHEN h < 0 THEN NULL WHEN h <= 1 THEN 'Low' WHEN h <= 3 THEN 'Medium' WHEN h <= 5 THEN 'High'
         WHEN h <= 100 THEN 'Very High' END AS app_usage_tier,
    CASE WHEN w < 0 THEN NULL WHEN w <= 10 THEN 'Near' WHEN w <= 20 THEN 'Medium' WHEN w <= 30 THEN 'Far'
         WHEN w <= 1000 THEN 'Very Far' END AS distance_tier,
    CASE WHEN d < 0 THEN NULL WHEN d <= 7 THEN 'Active' WHEN d <= 14 THEN 'Recently Active' WHEN d <= 30 THEN 'Inactive'
         WHEN d <= 60 THEN 'At Risk' WHEN d <= 1000 THEN 'Dormant' END AS inactivity_tier,
    CASE WHEN c < 0 THEN NULL WHEN c <= 100 THEN 'Low Value' WHEN c <= 200 THEN 'Medium Value'
         WHEN c <= 300 THEN 'High Value' WHEN c <= 10000 THEN 'Premium' END AS cashback_tier
FROM (
    SELECT customer_id, tenure AS t, order_count AS o, satisfaction_score AS s, hour_spend_on_app AS h,
        warehouse_to_home AS w, day_since_last_order AS d, cashback_amount AS c
    FROM {customers}
)
