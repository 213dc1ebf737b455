WITH required AS (
    SELECT list(column_name) AS wanted FROM (DESCRIBE shoppers)
), lines AS (
    SELECT *,
        regexp_full_match(line_text, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*') AS well_quoted,
        if(line_text = '', 0, len(string_split(regexp_replace(line_text, '"[^"]*"', '', 'g'), ','))) AS fields
    FROM export_lines
), headers AS (
    SELECT file_name, fields::INT AS column_count, string_split(replace(line_text, '"', ''), ',') AS found,
        (SELECT wanted FROM required) AS wanted
    FROM lines WHERE line_no = 1
), files AS (
    SELECT file_name, column_count,
        count(*) FILTER (line_no > 1 AND line_text <> '') AS data_lines,
        count(*) FILTER (
            line_no > 1 AND line_text <> '' AND (NOT well_quoted OR fields <> column_count)) AS malformed_lines,
        coalesce(array_to_string([w FOR w IN wanted IF NOT list_contains(found, w)], ','), '') AS missing_columns
    FROM headers JOIN lines USING (file_name) GROUP BY ALL
)
SELECT *,
    CASE WHEN data_lines = 0 THEN 'empty' WHEN missing_columns <> '' THEN 'missing_columns'
         WHEN malformed_lines > 0 THEN 'malformed' ELSE 'ok' END AS status
FROM files
