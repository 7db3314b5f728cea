SELECT
    principal AS underwriter, has_lead AS is_lead, cc AS cat_code, currency AS settlement_currency,
    count(*) AS claim_count, coalesce(sum(total_incurred), 0) AS total_incurred
FROM latest_claims
JOIN principal_sections USING (section_key)
WHERE party_role = 'Underwriter' AND cc <> '0'
GROUP BY principal, has_lead, cc, currency
