SELECT
    umr, month_start, ['No Flag', 'Non_Critical_Flag', 'Critical_Error_Flag'][max(level) + 1] AS severity,
    count(*) AS result_count, count(DISTINCT id) AS checked_rows
FROM keyed_claims
JOIN result_levels USING (id)
WHERE umr IS NOT NULL AND period IS NOT NULL
GROUP BY umr, month_start
