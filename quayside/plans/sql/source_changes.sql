WITH last_polls AS (
    SELECT DISTINCT ON (folder_id, file_name) * FROM polls ORDER BY poll_id DESC
), expected AS (
    SELECT DISTINCT folder_id, unnest([
        'EXP_2025.csv', 'EXP_2026.csv', 'IMP_2025.csv', 'IMP_2026.csv',
        'EXP_2025_MUN.csv', 'EXP_2026_MUN.csv', 'IMP_2025_MUN.csv', 'IMP_2026_MUN.csv',
        'NCM.csv', 'PAIS.csv', 'PAIS_BLOCO.csv', 'URF.csv'
    ]) AS file_name
    FROM polls
)
SELECT expected.*, p.poll_id,
       CASE WHEN p.poll_id IS NULL THEN 'MISSING'
            WHEN p.file_bytes IS NULL THEN 'ERROR'
            WHEN p.last_modified <> '' AND p.last_modified = (
                SELECT last_modified FROM polls earlier
                WHERE earlier.folder_id = p.folder_id AND earlier.file_name = p.file_name
                  AND earlier.poll_id < p.poll_id AND earlier.complete
                ORDER BY poll_id DESC LIMIT 1
            ) THEN 'CACHE'
            WHEN p.complete THEN 'DOWNLOADED'
            ELSE 'ERROR' END AS status
FROM expected LEFT JOIN last_polls p USING (folder_id, file_name)
