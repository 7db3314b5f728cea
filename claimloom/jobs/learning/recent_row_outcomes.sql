-- The rows that predict_critical_errors scores, with their real outcome.
SELECT id, max(level) = 2 AS is_critical
FROM claims
LEFT JOIN result_levels USING (id)
WHERE reporting_period_end_date >= '2024-07-01'
GROUP BY id
