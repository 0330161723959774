SELECT flow, product_code, unit_code, unit_name, sum(stat_qty) AS stat_qty, sum(fob_usd) AS fob_usd,
       sum(fob_usd) / nullif(sum(stat_qty), 0) AS usd_per_unit, unit_code = usual_unit_code AS is_usual_unit
FROM named_lines
GROUP BY ALL
