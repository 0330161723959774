WITH expected(file_name, file_group, flow, year) AS (
    VALUES ('EXP_2025.csv', 'ncm', 'exp', 2025), ('EXP_2026.csv', 'ncm', 'exp', 2026),
           ('IMP_2025.csv', 'ncm', 'imp', 2025), ('IMP_2026.csv', 'ncm', 'imp', 2026),
           ('EXP_2025_MUN.csv', 'mun', 'exp', 2025), ('EXP_2026_MUN.csv', 'mun', 'exp', 2026),
           ('IMP_2025_MUN.csv', 'mun', 'imp', 2025), ('IMP_2026_MUN.csv', 'mun', 'imp', 2026),
           ('NCM.csv', 'tabelas', NULL, NULL), ('PAIS.csv', 'tabelas', NULL, NULL),
           ('PAIS_BLOCO.csv', 'tabelas', NULL, NULL), ('URF.csv', 'tabelas', NULL, NULL)
)
SELECT folder_id, file_name, file_group, flow, year, size_bytes, last_modified, sha256
FROM (SELECT DISTINCT folder_id, expected.* FROM polls, expected)
LEFT JOIN current_copies USING (folder_id, file_name)
