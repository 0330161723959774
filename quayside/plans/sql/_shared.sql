-- The published tables under their English names, with each code reduced to its first line.
WITH
lines AS (
    SELECT volume_id, flow, co_ano AS year, co_mes AS month, co_ncm AS product_code,
           co_unid AS unit_code, co_pais AS country_code, sg_uf_ncm AS state_code,
           co_via AS mode_code, co_urf AS customs_code, qt_estat AS stat_qty, kg_liquido AS net_kg,
           vl_fob AS fob_usd, vl_frete AS freight_usd, vl_seguro AS insurance_usd
    FROM trade_lines
),
municipal AS (
    SELECT volume_id, flow, co_ano AS year, co_mes AS month, sh4 AS hs4_code,
           co_pais AS country_code, sg_uf_mun AS state_code, co_mun AS municipality_code,
           kg_liquido AS net_kg, vl_fob AS fob_usd
    FROM trade_municipal
),
revisions AS (
    SELECT timezone('UTC', released_at) AS released_at, flow, co_ano AS year, co_mes AS month,
           co_ncm AS product_code, co_unid AS unit_code, co_pais AS country_code,
           sg_uf_ncm AS state_code, co_via AS mode_code, co_urf AS customs_code,
           kg_liquido AS net_kg, vl_fob AS fob_usd
    FROM trade_revisions
),
latest_editions AS (
    SELECT * FROM revisions QUALIFY released_at = max(released_at) OVER (PARTITION BY flow, year)
),
product AS (
    SELECT DISTINCT ON (co_ncm) co_ncm AS product_code, no_ncm_esp AS product_name,
           co_unid AS usual_unit_code, co_sh6 AS hs6_code, co_fat_agreg AS factor_code
    FROM products WHERE co_ncm IS NOT NULL ORDER BY line_no
),
hs AS (
    SELECT DISTINCT ON (co_sh6) co_sh6 AS hs6_code, no_sh6_esp AS hs6_name, co_sh4 AS hs4_code,
           no_sh4_esp AS hs4_name, co_sh2 AS hs2_code, no_sh2_esp AS hs2_name,
           co_ncm_secrom AS section_code, no_sec_esp AS section_name
    FROM hs_codes WHERE co_sh6 IS NOT NULL ORDER BY line_no
),
country AS (
    SELECT DISTINCT ON (c.co_pais) c.co_pais AS country_code, no_pais_esp AS country_name,
           co_pais_isoa3 AS country_iso3, no_bloco_esp AS bloc_name
    FROM countries c LEFT JOIN country_blocs b ON b.co_pais = c.co_pais
    WHERE c.co_pais IS NOT NULL ORDER BY c.line_no, b.line_no
),
municipality AS (
    SELECT DISTINCT ON (co_mun_geo) co_mun_geo AS municipality_code, no_mun AS municipality_name,
           sg_uf AS home_state_code
    FROM municipalities WHERE co_mun_geo IS NOT NULL ORDER BY line_no
),
entries AS (
    SELECT DISTINCT ON (list_name, entry_code) * FROM code_lists
    WHERE entry_code IS NOT NULL ORDER BY line_no
),
named_lines AS (
    SELECT lines.*, product.* EXCLUDE (product_code), hs.* EXCLUDE (hs6_code),
           country.* EXCLUDE (country_code),
           f.entry_name AS factor_name, f.entry_group AS factor_group,
           s.entry_name AS state_name, s.entry_group AS region_name,
           m.entry_name AS mode_name, o.entry_name AS customs_name, u.entry_name AS unit_name
    FROM lines
    LEFT JOIN product USING (product_code)
    LEFT JOIN hs USING (hs6_code)
    LEFT JOIN country USING (country_code)
    LEFT JOIN entries f ON f.list_name = 'factor' AND f.entry_code = factor_code
    LEFT JOIN entries s ON s.list_name = 'state' AND s.entry_code = state_code
    LEFT JOIN entries m ON m.list_name = 'mode' AND m.entry_code = mode_code
    LEFT JOIN entries o ON o.list_name = 'customs' AND o.entry_code = customs_code
    LEFT JOIN entries u ON u.list_name = 'unit' AND u.entry_code = unit_code
),
named_municipal AS (
    SELECT municipal.*, municipality_name, country_name, bloc_name,
           entry_name AS state_name, entry_group AS region_name
    FROM municipal
    LEFT JOIN municipality USING (municipality_code)
    LEFT JOIN country USING (country_code)
    LEFT JOIN entries ON list_name = 'state' AND entry_code = state_code
),
month_names AS (
    SELECT unnest(range(1, 13)) AS month,
           unnest(['Ene', 'Feb', 'Mar', 'Abr', 'May', 'Jun',
                   'Jul', 'Ago', 'Sep', 'Oct', 'Nov', 'Dic']) AS month_name
),
-- The cleaned name of every office that has trade.
offices AS (
    SELECT customs_code,
           coalesce(customs_name, customs_code)
               .regexp_replace('^[\s\pZ]*\p{Nd}+[\s\pZ]*-[\s\pZ]*', '')
               .regexp_replace('^(ALF|IRF)( - |/)', '', 'i')
               .regexp_replace('^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS office_name
    FROM (SELECT DISTINCT customs_code, customs_name FROM named_lines WHERE customs_code IS NOT NULL)
),
-- Product facts with their age in months at the latest export month.
aged_lines AS (
    SELECT *, max(year * 12 + month) FILTER (flow = 'exp') OVER () - (year * 12 + month) AS age
    FROM named_lines
),
-- Every member of every dimension, per flow, with its rank by value over both flows.
ranked_members AS (
    SELECT dimension, dense_rank() OVER (PARTITION BY dimension ORDER BY total DESC, code) AS rank,
           code, name, flow, fob_usd, net_kg, n_records
    FROM (
        SELECT member[1] AS dimension, member[2] AS code, coalesce(member[3], member[2]) AS name, flow,
               sum(fob_usd) AS fob_usd, sum(net_kg) AS net_kg, count(*) AS n_records,
               coalesce(sum(sum(fob_usd)) OVER (PARTITION BY member[1], member[2]), 0) AS total
        FROM (
            SELECT flow, fob_usd, net_kg, unnest([
                ['country', country_code, country_name], ['state', state_code, state_name],
                ['hs4', hs4_code, hs4_name], ['section', section_code, section_name],
                ['mode', mode_code, mode_name], ['factor', factor_code, factor_name],
                ['product', product_code, product_name], ['customs', customs_code, customs_name]
            ]) AS member
            FROM named_lines
        )
        WHERE member[2] IS NOT NULL
        GROUP BY 1, 2, 3, 4
    )
),
ranked_municipalities AS (
    SELECT municipality_code,
           row_number() OVER (ORDER BY coalesce(sum(fob_usd), 0) DESC, municipality_code) AS rank
    FROM municipal WHERE municipality_code IS NOT NULL GROUP BY municipality_code
),
selected_flows AS (
    SELECT filter_id, unnest(list_intersect(if(len(flows) > 0, flows, ['exp']), ['exp', 'imp'])) AS flow
    FROM saved_filters
),
-- Each saved filter with the product facts of either flow that it matches.
filter_matches AS (
    SELECT filter_id, named_lines.*
    FROM saved_filters f JOIN named_lines
      ON CASE WHEN ym_start IS NOT NULL AND ym_end IS NOT NULL
              THEN year * 100 + month BETWEEN ym_start AND ym_end
              ELSE if(len(year_list) > 0, list_contains(year_list, year), true)
               AND if(len(month_list) > 0, list_contains(month_list, month), true) END
     AND if(len(f.countries) > 0, list_contains(f.countries, country_code), true)
     AND if(len(ufs) > 0, list_contains(ufs, state_code), true)
     AND if(len(sections) > 0, list_contains(sections, section_code), true)
     AND if(len(sh4) > 0, list_contains(sh4, hs4_code), true)
     AND if(len(vias) > 0, list_contains(vias, mode_code), true)
     AND if(len(fat_agreg) > 0, list_contains(fat_agreg, factor_code), true)
     AND if(len(urfs) > 0, list_contains(urfs, customs_code), true)
     AND if(len(ncms) > 0, list_contains(ncms, product_code), true)
),
polls AS (
    SELECT *, file_bytes IS NOT NULL
              AND coalesce(content_length, 0) IN (0, octet_length(file_bytes)) AS complete
    FROM landing_files
),
current_copies AS (
    SELECT DISTINCT ON (folder_id, file_name) folder_id, file_name, poll_id, last_modified,
           octet_length(file_bytes) AS size_bytes, sha256(file_bytes) AS sha256
    FROM polls WHERE complete ORDER BY poll_id DESC
),
control_lines AS (
    SELECT volume_id, line_no, cells[1] AS fact_file, figures[2] AS n_records,
           figures[3] AS stat_qty, figures[4] AS net_kg, figures[5] AS fob_usd
    FROM (
        SELECT *, [if(regexp_full_match(cell, '-?[0-9]+(\.[0-9]+)?'), try_cast(cell AS DOUBLE), NULL)
                   FOR cell IN cells] AS figures
        FROM (
            SELECT *, [trim(regexp_replace(cell, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'), '"')
                       FOR cell IN [arquivo, numero_linhas, qt_estat, kg_liquido, vl_fob]] AS cells
            FROM control_totals
        )
    )
),
-- Both fact tables as the four datasets that control totals speak of.
datasets AS (
    SELECT volume_id, flow || '_ncm' AS dataset, year, net_kg, fob_usd, stat_qty FROM lines
    UNION ALL
    SELECT volume_id, flow || '_mun', year, net_kg, fob_usd, NULL FROM municipal
),
control_checks AS (
    SELECT volume_id, dataset, year::INT AS year, metric,
           CASE metric WHEN 'numero_linhas' THEN claim.n_records WHEN 'kg_liquido' THEN claim.net_kg
                       WHEN 'vl_fob' THEN claim.fob_usd ELSE claim.stat_qty END AS official,
           CASE metric WHEN 'numero_linhas' THEN found.n_records WHEN 'kg_liquido' THEN found.net_kg
                       WHEN 'vl_fob' THEN found.fob_usd ELSE found.stat_qty END AS computed,
           computed - official AS delta,
           CASE WHEN held IS NULL THEN 'NO_TABLE'
                WHEN claim.line_no IS NULL THEN 'NO_CONTROL'
                WHEN found.n_records IS NULL THEN 'NO_DATA'
                WHEN delta = 0 THEN 'OK'
                WHEN abs(delta) / greatest(abs(official), 1) < 1e-9 THEN 'OK_APPROX'
                ELSE 'MISMATCH' END AS status,
           status IN ('OK', 'OK_APPROX') AS ok
    FROM (
        SELECT *, upper(dataset[:4]) || year || if(dataset LIKE '%mun', '_MUN', '') || '.csv' AS fact_file
        FROM (SELECT volume_id FROM datasets UNION SELECT volume_id FROM control_totals),
             unnest(['exp_ncm', 'imp_ncm', 'exp_mun', 'imp_mun']) d(dataset),
             range(2022, 2027) y(year),
             unnest(['numero_linhas', 'kg_liquido', 'vl_fob', 'qt_estat']) m(metric)
        WHERE metric <> 'qt_estat' OR dataset LIKE '%ncm'
    )
    LEFT JOIN (SELECT DISTINCT volume_id, dataset, true AS held FROM datasets) USING (volume_id, dataset)
    LEFT JOIN (
        SELECT volume_id, dataset, year, count(*) AS n_records,
               sum(net_kg) AS net_kg, sum(fob_usd) AS fob_usd, sum(stat_qty) AS stat_qty
        FROM datasets GROUP BY ALL
    ) found USING (volume_id, dataset, year)
    LEFT JOIN (
        SELECT DISTINCT ON (volume_id, fact_file) * FROM control_lines ORDER BY line_no
    ) claim USING (volume_id, fact_file)
)
