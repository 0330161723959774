SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY name, code) AS sort_order
FROM (
    SELECT DISTINCT
           unnest(['year', 'country', 'state', 'mode', 'factor', 'hs4', 'section']) AS dimension,
           unnest([year::VARCHAR, country_code, state_code, mode_code, factor_code, hs4_code, section_code]) AS code,
           unnest([year::VARCHAR, country_name, state_name, mode_name, factor_name, hs4_name, section_name]) AS name
    FROM named_lines WHERE flow = 'exp'
)
WHERE name IS NOT NULL
