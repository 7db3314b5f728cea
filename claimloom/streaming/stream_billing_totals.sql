WITH anchor AS (SELECT coalesce(max(month_start), DATE '2099-01-01') FROM keyed_claims)
SELECT
    umr, count(*) AS transactions,
    sum(if(month_start = (FROM anchor), amount, 0)) AS current_month_sum,
    sum(if(month_start < (FROM anchor), amount, 0)) AS previous_month_sum,
    sum(if(month_start > (FROM anchor), amount, 0)) AS later_sum
FROM keyed_billing
WHERE umr IS NOT NULL AND month_start IS NOT NULL AND amount IS NOT NULL
GROUP BY umr
