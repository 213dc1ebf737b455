WITH flagged AS (
    SELECT *, (COLUMNS(* EXCLUDE (customer_id, churn)) IS NULL)::INT AS "\0_missing"
    FROM (SELECT DISTINCT * FROM {customers})
)
SELECT *, list_sum([*COLUMNS('_missing$')])::INT AS missing_count FROM flagged
