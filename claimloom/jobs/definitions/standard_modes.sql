-- The eleven named modes without a folder, and the four folders without a named mode.
SELECT unnest([
    'umr-risk_code-lloyds_cat_code-section_no-settlement_currency-year_of_account',
    'umr-risk_code-lloyds_cat_code-section_no', 'umr-risk_code-lloyds_cat_code', 'umr-lloyds_cat_code',
    'umr-risk_code', 'umr', 'section_no', 'lloyds_cat_code', 'tpa', 'coverholder', 'underwriter'
]) AS export_by, '' AS folder
UNION ALL
SELECT '', unnest(['', 'Coverholder', 'Underwriter', 'Broker'])
