SELECT
    requested_at::DATE AS request_date, if(bad_argument IS NULL, report, 'quarantine') AS destination, bad_argument,
    count(*) AS request_count
FROM judged_calls
WHERE NOT saved
GROUP BY ALL
