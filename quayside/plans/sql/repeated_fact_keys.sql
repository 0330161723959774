SELECT volume_id, flow, year, month, product_code, unit_code, country_code, state_code, mode_code, customs_code,
       count(*) AS n_records,
       count(DISTINCT (stat_qty, net_kg, fob_usd, freight_usd, insurance_usd)) AS n_versions,
       sum(fob_usd) AS fob_usd
FROM lines
GROUP BY ALL
HAVING count(*) > 1
