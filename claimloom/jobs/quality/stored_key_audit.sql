WITH compared (source_table, key_column, stored_key, computed_key) AS (
    SELECT 'claims', 'umr_risk_cat_section', umr_risk_cat_section, bdx_key FROM keyed_claims
    UNION ALL SELECT 'claims', 'umr_risk_section', umr_risk_section, section_key FROM keyed_claims
    UNION ALL SELECT lower(party_role) || '_links', 'umr_risk_section', section_key, computed_section_key FROM all_links
    UNION ALL SELECT
        'contracts', 'umr_rc_sn', umr_rc_sn,
        umr || '_' || if(trim(risk_code, ' ') <> '', risk_code, '0')
            || '_' || if(trim(section_no, ' ') <> '', section_no, '0')
    FROM contracts
)
SELECT *, count(*) AS row_count FROM compared WHERE stored_key IS DISTINCT FROM computed_key GROUP BY ALL
