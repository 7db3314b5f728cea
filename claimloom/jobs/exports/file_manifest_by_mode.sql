WITH files AS (
    SELECT
        export_by, folder, period_folder, if(folder <> '' AND export_key <> 'None', export_key, '') AS group_folder,
        file_name, count(DISTINCT id) AS claim_rows
    FROM claims_by_mode
    WHERE period_folder IS NOT NULL
    GROUP BY ALL
)
SELECT
    * EXCLUDE (claim_rows),
    dense_rank() OVER (PARTITION BY export_by, folder ORDER BY file_name NULLS FIRST) AS file_number,
    claim_rows
FROM files
