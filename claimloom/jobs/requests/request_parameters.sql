SELECT request_id, position::INTEGER AS position, parameter_name, parameter_type, is_list, value_items
FROM call_parameters
WHERE NOT saved
