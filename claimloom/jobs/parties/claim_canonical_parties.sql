SELECT DISTINCT id, seller.resolved_name AS coverholder, handler.resolved_name AS tpa
FROM keyed_claims AS claim
LEFT JOIN all_links AS seller
    ON seller.party_role = 'Coverholder' AND seller.party_exists
    AND seller.name_key = upper(coverholder_name) || '_' || claim.section_key
LEFT JOIN all_links AS handler
    ON handler.party_role = 'TPA' AND handler.party_exists
    AND handler.name_key = upper(tpa_name) || '_' || claim.section_key
