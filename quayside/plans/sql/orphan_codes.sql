WITH used AS (
    SELECT 'ncm' AS grain, unnest(['product', 'unit', 'country', 'state', 'mode', 'customs']) AS dimension,
           unnest([product_code, unit_code, country_code, state_code, mode_code, customs_code]) AS code, fob_usd
    FROM lines
    UNION ALL
    SELECT 'mun', unnest(['country', 'state', 'municipality']),
           unnest([country_code, state_code, municipality_code]), fob_usd
    FROM municipal
), listed AS (
    SELECT list_name AS dimension, entry_code AS code FROM code_lists
    UNION SELECT 'product', co_ncm FROM products
    UNION SELECT 'country', co_pais FROM countries
    UNION SELECT 'municipality', co_mun_geo FROM municipalities
)
SELECT grain, dimension, code, count(*) AS n_records, sum(fob_usd) AS fob_usd
FROM used ANTI JOIN listed USING (dimension, code)
GROUP BY ALL
