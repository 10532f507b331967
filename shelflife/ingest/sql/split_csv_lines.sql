WITH checked AS (
    SELECT
        *,
        regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') AS is_well_quoted,
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1) AS written
    FROM csv_lines
    WHERE feed IN ('sku', 'order', 'click') AND line_no <> 1 AND line_text <> ''
)
SELECT
    line_id, feed, file_name, line_no, line_text,
    [nullif(nullif(trim(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, ' ' || chr(9)), ''), 'NA')
     FOR f IN written] AS fields,
    CASE WHEN NOT is_well_quoted THEN 'bad_quote'
         WHEN len(written) <> CASE feed WHEN 'sku' THEN 7 WHEN 'order' THEN 8 ELSE 5 END THEN 'field_count' END AS problem
FROM checked
