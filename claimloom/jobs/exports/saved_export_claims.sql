WITH aliases AS (
    SELECT request_id, target, list(folded_name) AS names
    FROM call_selections
    LEFT JOIN all_parties ON party_role = target AND principal = folded_item AND is_alias
    WHERE saved
    GROUP BY ALL
), calls AS (
    SELECT
        *,
        (SELECT names FROM aliases WHERE request_id = sent.request_id AND target = 'TPA') AS tpas,
        (SELECT names FROM aliases WHERE request_id = sent.request_id AND target = 'Coverholder') AS coverholders,
        (SELECT names FROM aliases WHERE request_id = sent.request_id AND target = 'Underwriter') AS underwriters
    FROM judged_calls AS sent
    WHERE saved
), candidates AS (
    SELECT
        request_id, id, reporting_period_end_date, keeps_unchecked, underwriters,
        [keeps_clean, keeps_non_critical, keeps_critical] AS keeps,
        coverholders IS NULL OR list_contains(coverholders, lower(rtrim(coverholder_name, ' '))) AS feeds_labels,
        [fields ->> name FOR name IN if(keeps_unchecked, [], group_columns)] AS raw_group
    FROM calls
    JOIN saved_export_scopes USING (request_id)
    JOIN (SELECT *, to_json(claims) AS fields FROM claims) ON umr_risk_cat_section = contract_key
    WHERE (tpas IS NULL OR list_contains(tpas, lower(rtrim(tpa_name, ' ')))) AND CASE filter_kind
        WHEN 'modified_range' THEN modified_on::DATE BETWEEN start_date AND end_date
        WHEN 'period_list' THEN list_contains(periods, reporting_period_end_date)
        ELSE true
    END
), grouped AS (
    SELECT *, [if(trim(code, ' ') <> '', code, '0') FOR code IN raw_group] AS normalized_group FROM candidates
), kept_groups AS (
    SELECT DISTINCT request_id, normalized_group, true AS is_kept
    FROM grouped
    JOIN result_levels USING (id)
    WHERE feeds_labels
    GROUP BY request_id, raw_group, normalized_group, keeps
    HAVING keeps[max(level) + 1]
)
SELECT DISTINCT request_id, id AS claim_row_id, reporting_period_end_date
FROM grouped
LEFT JOIN kept_groups USING (request_id, normalized_group)
JOIN claim_underwriters USING (id)
WHERE (keeps_unchecked OR is_kept)
    AND (underwriters IS NULL OR list_contains(underwriters, lower(rtrim(underwriter, ' '))))
