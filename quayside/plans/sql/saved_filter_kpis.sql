SELECT *, if(net_kg = 0, 0, fob_usd / net_kg) AS avg_price,
       sum(if(flow = 'exp', fob_usd, -fob_usd)) OVER (PARTITION BY filter_id) AS balance_usd,
       sum(fob_usd) OVER (PARTITION BY filter_id) AS turnover_usd
FROM (
    SELECT filter_id, flow, count(year) AS n_records, coalesce(sum(fob_usd), 0) AS fob_usd,
           coalesce(sum(net_kg), 0) AS net_kg, coalesce(sum(stat_qty), 0) AS stat_qty
    FROM selected_flows LEFT JOIN filter_matches USING (filter_id, flow) GROUP BY ALL
)
