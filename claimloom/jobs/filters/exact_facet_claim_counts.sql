-- The figures that approx_facet_claim_counts estimates.
WITH spanned AS (
    SELECT
        umr_risk_section AS section_key, umr, claim_reference,
        unnest([strftime(period, '%Y-%m'), strftime(period, '%Y'), 'all']) AS span
    FROM keyed_claims
    WHERE umr IS NOT NULL AND claim_reference IS NOT NULL AND period IS NOT NULL
)
SELECT party_role, principal, span, count(*) AS claim_rows, count(DISTINCT (umr, claim_reference)) AS claims
FROM spanned
JOIN principal_sections USING (section_key)
GROUP BY ALL
