WITH monthly AS (
    SELECT *
    FROM keyed_claims
    QUALIFY row_number() OVER (
        PARTITION BY umr, claim_reference, month_start ORDER BY period DESC, modified_on DESC NULLS LAST, id DESC
    ) = 1
), paid AS (
    SELECT
        umr, claim_reference, month_start, id,
        unnest(['indemnity', 'fees']) AS measure,
        unnest([previously_paid_indemnity, previously_paid_fees])::DECIMAL(28, 2) AS previously,
        unnest([paid_this_month_indemnity, paid_this_month_fees]) AS this_month
    FROM monthly
)
SELECT
    umr, claim_reference, later.month_start, measure, later.id,
    earlier.previously + earlier.this_month AS expected, later.previously AS reported, reported - expected AS difference
FROM paid AS later
JOIN paid AS earlier USING (umr, claim_reference, measure)
WHERE later.month_start = earlier.month_start + INTERVAL 1 MONTH AND difference <> 0
