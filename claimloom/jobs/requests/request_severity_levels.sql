SELECT * EXCLUDE (saved) FROM call_levels WHERE NOT saved
