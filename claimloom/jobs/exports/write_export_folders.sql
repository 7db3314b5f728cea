SELECT
    period_folder, group_folder, file_name, file_number, count(*) AS row_count,
    sum(total_incurred) AS total_incurred, coalesce(sum(length(notes)), 0)::BIGINT AS notes_length
FROM export_by_catastrophe
GROUP BY ALL
