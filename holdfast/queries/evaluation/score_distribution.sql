WITH ranges AS (
    SELECT model_name, y_true, min(y_prob) AS lo, max(y_prob) AS hi, count(*) AS size,
        if(lo = hi, 1, hi - lo) / 20 AS bin_width
    FROM {cases} GROUP BY model_name, y_true
), counts AS (
    SELECT model_name, y_true, if(lo = hi, 10, least(floor(((y_prob - lo) * 20) / (hi - lo)), 19))::INT AS bin_no,
        count(*) AS n
    FROM {cases} JOIN ranges USING (model_name, y_true) GROUP BY ALL
)
SELECT model_name, y_true, bin_no, if(lo = hi, lo - 0.5, lo) + (bin_no + 0.5) * bin_width AS bin_center, bin_width,
    coalesce(n, 0) AS case_count, case_count / (size * bin_width) AS density
FROM (SELECT *, unnest(range(20))::INT AS bin_no FROM ranges) LEFT JOIN counts USING (model_name, y_true, bin_no)
