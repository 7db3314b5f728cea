WITH reported AS (
    SELECT 'TPA' AS party_role, section_key, upper(tpa_name) AS reported_name FROM keyed_claims
    UNION ALL SELECT 'Coverholder', section_key, upper(coverholder_name) FROM keyed_claims
), counted AS (
    SELECT *, reported_name || '_' || section_key AS name_key, count(*) AS claim_rows
    FROM reported
    WHERE section_key IS NOT NULL
    GROUP BY ALL
), resolved AS (
    SELECT party_role, name_key, list_sort(list(DISTINCT resolved_name)) AS names
    FROM all_links
    WHERE party_exists
    GROUP BY ALL
)
SELECT
    party_role, section_key, reported_name,
    CASE
        WHEN names IS NULL THEN 'unlinked' WHEN len(names) > 1 THEN 'ambiguous' WHEN names = ['Missing'] THEN 'missing'
    END AS problem,
    coalesce(names, []) AS resolved_names,
    claim_rows
FROM counted
LEFT JOIN resolved USING (party_role, name_key)
WHERE problem IS NOT NULL
