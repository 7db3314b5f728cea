WITH source_rows (source_table, model_table, content, is_found) AS (
    SELECT 'claims', 'claims', to_json(t), umr_risk_cat_section IN (SELECT umr_rc_cc_sn FROM contracts) FROM claims AS t
    UNION ALL SELECT 'contracts', 'contracts', to_json(t), true FROM contracts AS t
    UNION ALL SELECT 'integrity_results', 'integrity_results', to_json(t), data_row_id IN (SELECT id FROM claims)
    FROM integrity_results AS t
    UNION ALL SELECT 'billing', 'billing', to_json(t), bdx_key IN (SELECT umr_rc_cc_sn FROM contracts) FROM billing AS t
    UNION ALL SELECT
        lower(party_role) || '_parties', 'parties', to_json(t),
        parent_id IS NULL OR parent_id IN (SELECT party_id FROM all_parties WHERE party_role = t.party_role)
    FROM all_parties AS t
    UNION ALL SELECT 'tpa_links', 'party_contracts', to_json(t), rls_tpa_id IN (SELECT id FROM tpa_parties)
    FROM tpa_links AS t
    UNION ALL SELECT
        'coverholder_links', 'party_contracts', to_json(t), rls_coverholder_id IN (SELECT id FROM coverholder_parties)
    FROM coverholder_links AS t
    UNION ALL SELECT
        'underwriter_links', 'party_contracts', to_json(t), rls_underwriter_id IN (SELECT id FROM underwriter_parties)
    FROM underwriter_links AS t
)
SELECT
    source_table, model_table, count(*) AS row_count, count(DISTINCT content) AS distinct_rows,
    count(*) FILTER (is_found IS NOT TRUE) AS orphan_rows
FROM source_rows
GROUP BY ALL
