SELECT *, null_share <= 0.8 AS kept
FROM (
    SELECT column_name, null_count, null_count / (SELECT count(*) FROM shopper_feed) AS null_share
    FROM (SELECT count(*) - count(COLUMNS(*)) FROM {feed}) UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))
)
