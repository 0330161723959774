WITH totals AS (
    SELECT flow, count(year) AS n_records, coalesce(sum(fob_usd), 0) AS fob_usd,
           coalesce(sum(net_kg), 0) AS net_kg, coalesce(sum(stat_qty), 0) AS stat_qty,
           if(flow = 'imp', coalesce(sum(fob_usd + freight_usd + insurance_usd), 0), NULL) AS cif_usd
    FROM unnest(['exp', 'imp']) flows(flow) LEFT JOIN lines USING (flow)
    GROUP BY flow
)
SELECT flow, n_records, fob_usd, net_kg, stat_qty, if(net_kg = 0, 0, fob_usd / net_kg) AS avg_price,
       cif_usd, cif_usd - fob_usd AS freight_insurance_usd,
       sum(if(flow = 'exp', fob_usd, -fob_usd)) OVER () AS balance_usd,
       sum(fob_usd) OVER () AS turnover_usd, balance_usd >= 0 AS is_surplus
FROM totals
