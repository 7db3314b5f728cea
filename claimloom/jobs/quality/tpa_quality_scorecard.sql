SELECT
    tpa, month_start, count(*) AS claim_rows,
    count(*) FILTER (level IS NULL) AS unchecked_rows,
    count(*) FILTER (level = 0) AS clean_rows,
    count(*) FILTER (level = 1) AS non_critical_rows,
    count(*) FILTER (level = 2) AS critical_rows,
    critical_rows / nullif(count(level), 0) AS critical_share
FROM keyed_claims
JOIN (SELECT DISTINCT id, tpa FROM claim_canonical_parties) USING (id)
LEFT JOIN (SELECT id, max(level) AS level FROM result_levels GROUP BY id) USING (id)
WHERE period IS NOT NULL
GROUP BY tpa, month_start
