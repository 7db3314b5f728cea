SELECT
    party_role, party_id, party_name, parent_id, parent_name, umr, rc AS risk_code, sn AS section_no,
    section_key, name_key, is_lead
FROM all_links
