SELECT umr, risk_code, section_no, critical_error_flag, non_critical_flag, CASE
    WHEN critical_error_flag THEN 'Critical_Error_Flag'
    WHEN NOT critical_error_flag AND non_critical_flag THEN 'Non_Critical_Flag'
    ELSE 'No Flag'
END AS severity
FROM keyed_claims
JOIN integrity_results ON data_row_id = id
QUALIFY row_number() OVER (
    PARTITION BY umr, risk_code, section_no
    ORDER BY critical_error_flag DESC NULLS LAST, non_critical_flag DESC NULLS LAST
) = 1
