WITH used AS (
    SELECT unnest(['product', 'country', 'state', 'mode', 'customs']) AS dimension,
           unnest([product_code, country_code, state_code, mode_code, customs_code]) AS code, flow, fob_usd AS usd
    FROM lines
    UNION ALL
    SELECT 'municipality', municipality_code, flow, fob_usd FROM municipal
), listed AS (
    SELECT list_name AS dimension, entry_code AS code FROM code_lists WHERE list_name IN ('state', 'mode', 'customs')
    UNION ALL SELECT 'product', co_ncm FROM products
    UNION ALL SELECT 'country', co_pais FROM countries
    UNION ALL SELECT 'municipality', co_mun_geo FROM municipalities
)
SELECT dimension, code, n_lines, count(flow) AS n_records, coalesce(sum(usd), 0) AS fob_usd,
       n_records * (n_lines - 1) AS surplus_records, fob_usd * (n_lines - 1) AS surplus_usd
FROM (SELECT dimension, code, count(code) AS n_lines FROM listed GROUP BY ALL HAVING n_lines > 1)
LEFT JOIN used USING (dimension, code)
GROUP BY dimension, code, n_lines
