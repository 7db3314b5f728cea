-- The links of the three roles, each with its party.
WITH stacked AS (
    SELECT 'TPA' AS party_role, rls_tpa_id AS party_id, tpa_umr_risk_section AS name_key, * FROM tpa_links
    UNION ALL BY NAME
    SELECT 'Coverholder' AS party_role, rls_coverholder_id AS party_id, coverholder_umr_risk_section AS name_key, *
    FROM coverholder_links
    UNION ALL BY NAME
    SELECT 'Underwriter' AS party_role, rls_underwriter_id AS party_id, * FROM underwriter_links
), coded AS (
    SELECT
        party_role, party_id, umr, umr_risk_section AS section_key, name_key, is_lead,
        if(trim(risk_code, ' ') <> '', risk_code, '0') AS rc,
        if(trim(section_no, ' ') <> '', section_no, '0') AS sn,
        umr || '_' || rc || '_' || sn AS computed_section_key
    FROM stacked
)
SELECT *, umr IS NOT NULL AND bool_or(is_lead IS TRUE) OVER (PARTITION BY umr, rc, sn) AS lead_backed
FROM coded
LEFT JOIN all_parties USING (party_role, party_id)
