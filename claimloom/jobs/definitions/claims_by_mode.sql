-- Each claims row's export key, file name and billing match in each standard mode.
SELECT
    export_by, folder, id, month_start, period_folder, bdx_key, coverholder, tpa, underwriter, broker,
    CASE lower(export_by || folder)
        WHEN 'umr-risk_code-lloyds_cat_code-section_no-settlement_currency-year_of_account' THEN bdx_key
        WHEN 'umr-risk_code-lloyds_cat_code-section_no' THEN umr || '_' || rc || '_' || cc || '_' || sn
        WHEN 'umr-risk_code-lloyds_cat_code' THEN umr || '_' || rc || '_' || cc
        WHEN 'umr-lloyds_cat_code' THEN umr || '_' || cc
        WHEN 'umr-risk_code' THEN umr || '_' || rc
        WHEN 'umr' THEN umr
        WHEN 'section_no' THEN sn
        WHEN 'lloyds_cat_code' THEN cc
        WHEN 'tpa' THEN tpa
        WHEN 'coverholder' THEN coverholder
        WHEN 'underwriter' THEN underwriter
        WHEN 'broker' THEN broker
        ELSE ''
    END AS export_key,
    if(
        export_by || folder = '',
        period_folder,
        if(export_by LIKE 'umr%', coverholder || '-', '')
            || replace(coalesce(export_key, '0'), '_', '-') || '-(' || period_folder || ')'
    ) AS file_name,
    CASE
        WHEN export_by LIKE 'umr%' THEN export_key
        WHEN export_by IN ('section_no', 'lloyds_cat_code') THEN umr || chr(0) || export_key
        WHEN export_by <> '' THEN bdx_key || chr(0) || lower(rtrim(export_key, ' '))
        ELSE bdx_key
    END AS billing_match
FROM (SELECT *, unnest((SELECT list(modes) FROM standard_modes AS modes), recursive := true) FROM claim_parties)
