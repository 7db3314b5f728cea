-- Claims rows, repeated for each of their coverholders, TPAs and underwriters.
SELECT keyed_claims.*, coverholder, tpa, underwriter
FROM keyed_claims
JOIN claim_canonical_parties USING (id)
JOIN claim_underwriters USING (id)
