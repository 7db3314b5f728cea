SELECT * EXCLUDE (saved) FROM call_dates WHERE NOT saved
