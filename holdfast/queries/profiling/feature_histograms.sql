WITH subjects AS {customers}, cells AS (
    SELECT feature, x FROM {numbers} WHERE x IS NOT NULL
), ranges AS (
    SELECT feature, min(x) AS lo, max(x) AS hi, if(lo = hi, 1, ceil(log2(count(*))) + 1)::INT AS k
    FROM cells GROUP BY feature
), counts AS (
    SELECT feature, if(lo = hi, 0, least(floor(((x - lo) * k) / (hi - lo)), k - 1))::INT AS bin_no, count(*) AS n
    FROM cells JOIN ranges USING (feature) GROUP BY ALL
)
SELECT feature, bin_no, lo + bin_no * (hi - lo) / k AS bin_low, lo + (bin_no + 1) * (hi - lo) / k AS bin_high,
    coalesce(n, 0) AS value_count
FROM (SELECT *, unnest(range(k))::INT AS bin_no FROM ranges) LEFT JOIN counts USING (feature, bin_no)
