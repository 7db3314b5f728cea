-- The columns of claims after the first four.
SELECT
    cid AS place,
    name AS column_name,
    type LIKE 'DECIMAL%' AS is_numeric,
    name IN (
        'date_of_loss_to', 'reg_no_of_vehicle_etc', 'ceded_reinsurance', 'medical_plan',
        'patient_name', 'treatment_type', 'country_of_treatment', 'date_of_treatment'
    ) AS is_denied
FROM pragma_table_info('claims')
WHERE cid >= 4
