WITH number_fields (feed, field_no, form) AS (
    VALUES ('sku', 2, '-?[0-9]{1,9}'), ('order', 5, '-?[0-9]{1,9}'), ('order', 6, '-?[0-9]{1,9}'),
           ('order', 7, '-?[0-9]{1,9}(\.[0-9]+)?')
)
SELECT line_id, 0 AS field_no, feed, file_name, line_no, problem, line_text AS found_text
FROM split_csv_lines
WHERE problem IS NOT NULL
UNION ALL
SELECT line_id, field_no, feed, file_name, line_no, 'bad_number', fields[field_no]
FROM split_csv_lines
JOIN number_fields USING (feed)
WHERE problem IS NULL AND NOT regexp_full_match(fields[field_no], form)
