WITH subjects AS (SELECT DISTINCT * FROM {customers}), cells AS {numbers}, terms AS (
    SELECT *, split_part(term, ' ', 1) AS feature, split_part(term, ' ', 2) AS op, split_part(term, ' ', 3)::DOUBLE AS y
    FROM (SELECT *, unnest(string_split(rule_text, ' and ')) AS term FROM segment_rules)
), tried AS (
    SELECT customer_id, rule_set, rule_id, priority, segment,
        bool_and((CASE op WHEN '<' THEN x < y WHEN '<=' THEN x <= y WHEN '>' THEN x > y WHEN '>=' THEN x >= y
                          WHEN '==' THEN x = y ELSE x <> y END) IS TRUE) AS holds
    FROM terms JOIN cells USING (feature)
    WHERE rule_set NOT IN (SELECT rule_set FROM terms WHERE feature NOT IN (SELECT feature FROM cells))
    GROUP BY ALL
)
SELECT customer_id, rule_set,
    arg_min(rule_id, priority) FILTER (holds) AS rule_id, arg_min(segment, priority) FILTER (holds) AS segment
FROM tried GROUP BY customer_id, rule_set
