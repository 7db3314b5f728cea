-- Billing rows with their normalized codes and month.
SELECT
    *,
    date_trunc('month', reporting_period_end_date)::DATE AS month_start,
    if(trim(risk_code, ' ') <> '', risk_code, '0') AS rc,
    if(trim(cat_code, ' ') <> '', cat_code, '0') AS cc,
    if(trim(section_no, ' ') <> '', section_no, '0') AS sn
FROM billing
