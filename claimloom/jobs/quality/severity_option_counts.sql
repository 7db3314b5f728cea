WITH grouped AS (
    SELECT
        id,
        unnest(['umr', 'section', 'claim']) AS grain,
        unnest([[umr], [umr, risk_code, section_no], [umr, claim_reference]]) AS raw_group
    FROM keyed_claims
), normalized AS (
    SELECT *, [if(trim(code, ' ') <> '', code, '0') FOR code IN raw_group] AS normalized_group FROM grouped
), group_levels AS (
    SELECT grain, normalized_group, max(level) AS level
    FROM normalized
    JOIN result_levels USING (id)
    GROUP BY grain, raw_group, normalized_group
), settings (critical_option, non_critical_option, kept) AS (
    VALUES (0, 0, [0]), (0, 1, [0, 1]), (1, 0, [0, 2]), (1, 1, [1, 2]),
        (1, NULL, [2]), (NULL, 1, [1]), (NULL, NULL, NULL)
)
SELECT
    grain, critical_option, non_critical_option,
    count(DISTINCT id) FILTER (kept IS NULL OR list_contains(kept, level)) AS claim_rows
FROM (SELECT unnest(['umr', 'section', 'claim']) AS grain, * FROM settings)
LEFT JOIN normalized USING (grain)
LEFT JOIN group_levels USING (grain, normalized_group)
GROUP BY ALL
