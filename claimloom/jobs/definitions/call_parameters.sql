-- One row per element of each call's parameter list, with its items as sent and as cleaned pieces.
WITH elements AS (
    SELECT saved, request_id, generate_subscripts(parameters, 1) AS position, unnest(parameters) AS element
    FROM all_calls
), unpacked AS (
    SELECT
        saved, request_id, position,
        element ->> '$.name' AS parameter_name,
        element ->> '$.type' AS parameter_type,
        json_type(element, '$.value') IS NOT DISTINCT FROM 'ARRAY' AS is_list,
        CASE
            WHEN is_list THEN element ->> '$.value[*]'
            WHEN (element ->> '$.value') IS NOT NULL THEN [element ->> '$.value']
        END AS value_items
    FROM elements
)
SELECT
    *,
    lower(rtrim(parameter_name, ' ')) AS folded_name,
    [
        trim(regexp_replace(piece, '[\n\r\t\x{a0}]', ' ', 'g'), ' ')
        FOR piece IN flatten([string_split(item, ',') FOR item IN value_items IF item IS NOT NULL])
    ] AS pieces
FROM unpacked
