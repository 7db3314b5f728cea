SELECT request_id, parameter_name, item, is_default FROM call_selections WHERE NOT saved
