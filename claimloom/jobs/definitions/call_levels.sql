-- The levels that each export call keeps; null where its flags are invalid.
WITH spelled AS (
    SELECT
        saved, request_id,
        list_sort([lower(rtrim(flag ->> '$.name', ' ')) || '=' || (flag ->> '$.value') FOR flag IN flags]) AS setting
    FROM all_calls
    WHERE report = 'export'
), meanings (setting, keeps_unchecked, keeps_clean, keeps_non_critical, keeps_critical) AS (
    VALUES
        ([], true, true, true, true),
        (['critical_error_flag=0', 'non_critical_flag=0'], false, true, false, false),
        (['critical_error_flag=0', 'non_critical_flag=1'], false, true, true, false),
        (['critical_error_flag=1', 'non_critical_flag=0'], false, true, false, true),
        (['critical_error_flag=1', 'non_critical_flag=1'], false, false, true, true),
        (['critical_error_flag=1'], false, false, false, true),
        (['non_critical_flag=1'], false, false, true, false),
        (['critical_error_flag=0'], false, false, false, false),
        (['non_critical_flag=0'], false, false, false, false)
)
SELECT * EXCLUDE (setting) FROM spelled LEFT JOIN meanings USING (setting)
