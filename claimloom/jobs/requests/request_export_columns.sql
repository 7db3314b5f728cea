SELECT * EXCLUDE (saved) FROM call_columns WHERE NOT saved
