WITH tested AS (
    SELECT
        bdx_key, reporting_period_end_date, amount,
        unnest(['TPA', 'Coverholder', 'Underwriter']) AS party_role,
        unnest([tpa, coverholder, underwriter]) AS billed_name
    FROM billing
), named AS (
    SELECT
        bdx_key,
        unnest(['TPA', 'Coverholder', 'Underwriter']) AS party_role,
        lower(rtrim(unnest([tpa, coverholder, underwriter]), ' ')) AS name
    FROM claim_parties
), judged AS (
    SELECT *, CASE
        WHEN reporting_period_end_date IS NULL THEN 'no_period'
        WHEN names IS NULL THEN 'no_claims'
        WHEN billed_name IS NULL THEN 'no_name'
        WHEN NOT list_contains(names, lower(rtrim(billed_name, ' '))) THEN 'other_name'
    END AS reason
    FROM tested
    LEFT JOIN (SELECT bdx_key, party_role, list(DISTINCT name) AS names FROM named GROUP BY ALL)
        USING (bdx_key, party_role)
)
SELECT party_role, billed_name, reason, count(*) AS transactions, coalesce(sum(amount), 0) AS amount
FROM judged
WHERE reason IS NOT NULL
GROUP BY ALL
