-- The date filter of each export or facets call with readable parameters.
WITH deciding AS (
    SELECT
        saved, request_id, folded_name, is_list,
        list_sort([
            if(regexp_full_match(piece, '\d{4}-\d\d-\d\d') AND piece >= '0001', try_cast(piece AS DATE), NULL)
            FOR piece IN pieces IF piece <> ''
        ]) AS dates
    FROM call_parameters
    WHERE folded_name IN ('modified_on', 'reporting_period_end_date') AND value_items IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY saved, request_id ORDER BY folded_name <> 'modified_on', position) = 1
), meant AS (
    SELECT
        saved, request_id, dates,
        CASE
            WHEN folded_name IS NULL THEN 'none'
            WHEN folded_name = 'modified_on' THEN 'modified_range'
            WHEN report = 'facets' AND NOT is_list THEN 'period_range'
            ELSE 'period_list'
        END AS meaning
    FROM all_calls
    LEFT JOIN deciding USING (saved, request_id)
    WHERE report IN ('export', 'facets') AND parameters IS NOT NULL
)
SELECT
    saved, request_id,
    if(list_count(dates) < len(dates) OR meaning LIKE '%range' AND len(dates) < 2, 'invalid', meaning) AS filter_kind,
    if(filter_kind LIKE '%range', dates[1], NULL) AS start_date,
    if(filter_kind LIKE '%range', dates[2], NULL) AS end_date,
    if(filter_kind = 'period_list', list_sort(list_distinct(dates)), NULL) AS periods
FROM meant
