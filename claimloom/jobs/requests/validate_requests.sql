SELECT request_id, bad_argument FROM judged_calls WHERE NOT saved
