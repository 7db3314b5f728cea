-- The columns that each export call gets.
SELECT
    saved, request_id, row_number() OVER (PARTITION BY saved, request_id ORDER BY place)::INTEGER AS position,
    column_name, is_numeric
FROM (SELECT DISTINCT saved, request_id, unnest(wanted_columns) AS column_name FROM all_calls WHERE report = 'export')
JOIN catalogue_columns USING (column_name)
WHERE NOT is_denied
