-- Each call's selected items. `target` is the role that an item selects in, or 'UMR'.
WITH known (target, parameter_name) AS (
    VALUES ('TPA', 'TPA_Name'), ('Coverholder', 'Coverholder_Name'), ('Underwriter', 'Underwriter_Name'),
        ('UMR', 'Unique_Market_Reference_UMR')
), picked AS (
    SELECT DISTINCT saved, request_id, target, known.parameter_name, unnest(if(pieces = [], [''], pieces)) AS item
    FROM call_parameters
    JOIN known ON lower(known.parameter_name) = folded_name
    WHERE value_items IS NOT NULL
), with_defaults AS (
    SELECT *, false AS is_default FROM picked
    UNION ALL
    SELECT saved, request_id, target, parameter_name, role_value, true
    FROM all_calls
    JOIN known ON target = caller_role
    ANTI JOIN picked USING (saved, request_id, target)
    WHERE report = 'export' AND parameters IS NOT NULL
)
SELECT *, lower(rtrim(item, ' ')) AS folded_item FROM with_defaults
