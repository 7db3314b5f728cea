WITH submitted AS (
    SELECT
        unique_market_reference_umr AS umr, claim_reference, reporting_period_end_date, id, modified_on, total_incurred,
        to_json(claims) AS sent,
        lag(to_json(claims)) OVER (
            PARTITION BY unique_market_reference_umr, claim_reference, reporting_period_end_date
            ORDER BY modified_on NULLS FIRST, id
        ) AS earlier
    FROM claims
    WHERE umr IS NOT NULL AND claim_reference IS NOT NULL AND reporting_period_end_date IS NOT NULL
), compared AS (
    SELECT
        *,
        coalesce(list_filter(
            json_keys(earlier),
            lambda name: name NOT IN ('id', 'modified_on', 'umr_risk_section', 'umr_risk_cat_section')
                AND json_extract_string(sent, name) IS DISTINCT FROM json_extract_string(earlier, name)
        ), []) AS changed_columns
    FROM submitted
), numbered AS (
    SELECT
        *,
        earlier IS NULL OR changed_columns <> [] AS starts_version,
        count(*) FILTER (earlier IS NULL OR changed_columns <> []) OVER (
            PARTITION BY umr, claim_reference, reporting_period_end_date ORDER BY modified_on NULLS FIRST, id
        ) AS version
    FROM compared
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY umr, claim_reference, reporting_period_end_date, version) AS submissions
    FROM numbered
)
SELECT
    umr, claim_reference, reporting_period_end_date, version, id,
    modified_on AS valid_from,
    lead(modified_on) OVER later AS valid_to,
    lead(version) OVER later IS NULL AS is_current,
    submissions, changed_columns, total_incurred
FROM counted
WHERE starts_version
WINDOW later AS (PARTITION BY umr, claim_reference, reporting_period_end_date ORDER BY version)
