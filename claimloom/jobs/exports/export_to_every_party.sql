WITH covered AS (
    SELECT DISTINCT party_role, principal AS recipient, umr_rc_cc_sn
    FROM all_links
    JOIN contracts ON umr_rc_sn = computed_section_key AND bdx_status
    WHERE is_alias AND principal IS NOT NULL AND (party_role <> 'TPA' OR lead_backed)
), exported AS (
    SELECT DISTINCT
        party_role, recipient, period_folder, month_start, umr, bdx_key,
        coverholder || '-' || replace(coalesce(umr, '0'), '_', '-') || '-(' || period_folder || ')' AS file_name,
        coverholder_name, tpa_name, risk_code, section_no, settlement_currency, claim_reference, claim_status,
        paid_this_month_indemnity, reserve_indemnity, total_incurred
    FROM claim_parties
    JOIN covered ON umr_rc_cc_sn = umr_risk_cat_section
    WHERE period IS NOT NULL AND (party_role = 'Coverholder' OR EXISTS (
        SELECT 1
        FROM all_parties AS party
        WHERE is_alias AND party.party_role = covered.party_role AND principal = recipient
            AND folded_name = lower(rtrim(if(covered.party_role = 'TPA', tpa_name, underwriter), ' '))
    ))
), files AS (
    SELECT
        *,
        dense_rank() OVER (PARTITION BY party_role, recipient ORDER BY file_name NULLS FIRST) AS file_number,
        max(month_start) OVER (PARTITION BY party_role, recipient) AS anchor
    FROM exported
), totals AS (
    SELECT
        umr, anchor,
        sum(amount) FILTER (month_start = anchor) AS this_month,
        sum(amount) FILTER (month_start < anchor) AS earlier
    FROM (SELECT DISTINCT umr, anchor FROM files) AS wanted
    JOIN keyed_billing USING (umr)
    GROUP BY umr, anchor
)
SELECT
    party_role, recipient, period_folder, file_name, file_number,
    count(*) AS row_count,
    sum(total_incurred) AS total_incurred,
    max(coalesce(this_month, 0)) AS current_month_sum,
    max(coalesce(earlier, 0)) AS previous_month_sum
FROM files
LEFT JOIN totals USING (umr, anchor)
GROUP BY party_role, recipient, period_folder, file_name, file_number
