SELECT *
FROM (
    SELECT folder_id, file_name, count(*) AS n_polls, count(*) FILTER (NOT complete) AS n_incomplete,
           count(DISTINCT file_bytes) FILTER (complete) AS n_versions
    FROM polls GROUP BY ALL
)
LEFT JOIN current_copies USING (folder_id, file_name)
