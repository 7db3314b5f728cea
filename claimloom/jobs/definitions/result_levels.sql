-- Integrity results as 2 for critical, 1 for non-critical and 0 for clean.
SELECT
    data_row_id AS id,
    CASE WHEN critical_error_flag THEN 2 WHEN NOT critical_error_flag AND non_critical_flag THEN 1 ELSE 0 END AS level
FROM integrity_results
