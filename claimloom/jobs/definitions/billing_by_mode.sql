-- Each billing row's match for each value of export_by.
SELECT
    export_by, month_start, amount,
    CASE export_by
        WHEN 'umr-risk_code-lloyds_cat_code-section_no' THEN umr || '_' || rc || '_' || cc || '_' || sn
        WHEN 'umr-risk_code-lloyds_cat_code' THEN umr || '_' || rc || '_' || cc
        WHEN 'umr-lloyds_cat_code' THEN umr || '_' || cc
        WHEN 'umr-risk_code' THEN umr || '_' || rc
        WHEN 'umr' THEN umr
        WHEN 'section_no' THEN umr || chr(0) || sn
        WHEN 'lloyds_cat_code' THEN umr || chr(0) || cc
        WHEN 'tpa' THEN bdx_key || chr(0) || lower(rtrim(tpa, ' '))
        WHEN 'coverholder' THEN bdx_key || chr(0) || lower(rtrim(coverholder, ' '))
        WHEN 'underwriter' THEN bdx_key || chr(0) || lower(rtrim(underwriter, ' '))
        ELSE bdx_key
    END AS billing_match
FROM (SELECT *, unnest((SELECT list(DISTINCT export_by) FROM standard_modes)) AS export_by FROM keyed_billing)
