-- Every call with its first bad argument, and its date filter.
WITH calls AS (
    SELECT
        *,
        lower(rtrim(export_by, ' ')) AS mode,
        lower(rtrim(group_by_selection, ' ')) AS folder,
        (SELECT list(column_name) FROM catalogue_columns) AS catalogue,
        (SELECT string_agg(name, '|') FROM pragma_table_info('contracts')) || '|reserve_status|claim_status' AS sortable
    FROM all_calls
    LEFT JOIN call_dates USING (saved, request_id)
    LEFT JOIN call_levels USING (saved, request_id)
    LEFT JOIN (SELECT saved, request_id, list(column_name) AS granted FROM call_columns GROUP BY ALL)
        USING (saved, request_id)
)
SELECT *, CASE
    WHEN report IN ('export', 'facets', 'browse') IS NOT TRUE THEN 'kind'
    WHEN caller_role IS NULL THEN 'user_role'
    WHEN report <> 'facets' AND status IN ('active', 'inactive', 'all') IS NOT TRUE THEN 'umr_criteria'
    WHEN report <> 'browse' AND coalesce(filter_kind, 'invalid') = 'invalid' THEN 'parameter_list'
    WHEN report = 'export' THEN CASE
        WHEN keeps_unchecked IS NULL THEN 'flag_list'
        WHEN granted IS NULL THEN 'column_list'
        WHEN len(flags) > 0 AND (len(group_columns) > 0 AND list_has_all(catalogue, group_columns)) IS NOT TRUE
            THEN 'group_by'
        WHEN mode IN (SELECT export_by FROM standard_modes) IS NOT TRUE THEN 'export_by'
        WHEN (folder IN ('', 'coverholder', 'underwriter', 'broker') OR folder = 'tpa' AND mode <> '') IS NOT TRUE
            THEN 'group_by_selection'
    END
    WHEN report = 'browse' THEN CASE
        WHEN lower(rtrim(fcp_status, ' ')) IN ('active', 'inactive', 'all') IS NOT TRUE THEN 'fcp_status'
        WHEN lower(rtrim(reserve, ' ')) IN ('true', 'false', 'all') IS NOT TRUE THEN 'reserve'
        WHEN lower(rtrim(claim_status, ' ')) IN ('true', 'false', 'all') IS NOT TRUE THEN 'claim_status'
        WHEN (page_no >= 1) IS NOT TRUE THEN 'page_no'
        WHEN (page_size >= 1) IS NOT TRUE THEN 'page_size'
        WHEN regexp_full_match(lower(sort_by) || ',', '( *(' || sortable || ')( +asc| +desc)? *,)+') IS NOT TRUE
            THEN 'sort_by'
    END
END AS bad_argument
FROM calls
