SELECT DISTINCT id, party_name AS underwriter, broker
FROM keyed_claims AS claim
LEFT JOIN all_links AS link ON party_role = 'Underwriter' AND party_exists AND link.section_key = claim.section_key
