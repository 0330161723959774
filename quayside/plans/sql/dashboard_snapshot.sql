WITH items AS (
    SELECT flow, year, fob_usd, net_kg,
           unnest(['kpi', 'month', 'country', 'state', 'factor', 'hs4', 'section']) AS panel,
           unnest(['all', (year * 100 + month)::VARCHAR, country_code, state_code,
                   factor_code, hs4_code, section_code]) AS item,
           unnest([NULL, NULL, 15, 27, 10, 15, 21]) AS shown
    FROM named_lines
    UNION ALL
    SELECT flow, year, fob_usd, net_kg, 'municipality', municipality_code, 15 FROM municipal
), totals AS (
    SELECT panel, item, flow, shown, sum(fob_usd) AS fob_usd, sum(net_kg) AS net_kg,
           coalesce(sum(sum(fob_usd)) OVER (PARTITION BY panel, item), 0) AS total
    FROM items WHERE year IN (2025, 2026) AND item IS NOT NULL GROUP BY panel, item, flow, shown
)
SELECT panel, item, flow, fob_usd, net_kg
FROM totals
QUALIFY shown IS NULL OR dense_rank() OVER (PARTITION BY panel ORDER BY total DESC, item) <= shown
