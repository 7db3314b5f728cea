-- Logged and saved calls together, with their JSON arguments as lists where they are arrays of the right type.
WITH sent AS (
    SELECT false AS saved, * FROM requests UNION ALL BY NAME SELECT true AS saved, * FROM saved_requests
), parsed AS (
    SELECT *, try_cast(COLUMNS('^(.*_list|group_by)$') AS JSON) AS 'json_\1' FROM sent
), listed AS (
    SELECT *, if(json_type(COLUMNS('^json_(.*)')) = 'ARRAY', COLUMNS('^json_(.*)') -> '$[*]', NULL) AS 'in_\1'
    FROM parsed
)
SELECT
    *,
    lower(rtrim(kind, ' ')) AS report,
    CASE lower(rtrim(user_role, ' '))
        WHEN 'admin' THEN 'admin' WHEN 'tpa' THEN 'TPA'
        WHEN 'coverholder' THEN 'Coverholder' WHEN 'underwriter' THEN 'Underwriter'
    END AS caller_role,
    lower(rtrim(umr_criteria, ' ')) AS status,
    if([x FOR x IN in_parameter_list IF json_type(x) IS DISTINCT FROM 'OBJECT'] = [], in_parameter_list, NULL)
        AS parameters,
    if([x FOR x IN in_flag_list IF json_type(x) IS DISTINCT FROM 'OBJECT'] = [], in_flag_list, NULL) AS flags,
    if([x FOR x IN in_column_list IF json_type(x) IS DISTINCT FROM 'VARCHAR'] = [],
        [lower(rtrim(x ->> '$', ' ')) FOR x IN in_column_list], NULL) AS wanted_columns,
    if([x FOR x IN in_group_by IF json_type(x) IS DISTINCT FROM 'VARCHAR'] = [],
        [lower(rtrim(x ->> '$', ' ')) FOR x IN in_group_by], NULL) AS group_columns
FROM listed
