-- The rows of `subjects`, one per customer, with the margin and probability of the saved trees.
WITH RECURSIVE cells AS MATERIALIZED (
    SELECT customer_id, feature, x, NULL::VARCHAR AS level FROM {numbers}
    UNION ALL
    SELECT customer_id, feature, NULL, level FROM {texts}
), walk AS (
    SELECT customer_id, unnest((SELECT list(DISTINCT tree_no) FROM tree_nodes)) AS tree_no, 1 AS node_no FROM subjects
    UNION ALL
    SELECT customer_id, tree_no,
        2 * node_no + if(coalesce(if(kind = 'numeric', x < threshold, level = category), missing_left), 0, 1)
    FROM walk JOIN tree_nodes USING (tree_no, node_no) JOIN cells USING (customer_id, feature)
    WHERE kind <> 'leaf'
), margins AS (
    SELECT customer_id, sum(leaf_value) AS margin
    FROM walk JOIN tree_nodes USING (tree_no, node_no) WHERE kind = 'leaf' GROUP BY customer_id
)
SELECT *, 1 / (1 + exp(-margin)) AS probability FROM subjects JOIN margins USING (customer_id)
