SELECT dataset, year, count(*) AS n_records,
       sum(net_kg) AS net_kg, sum(fob_usd) AS fob_usd, sum(stat_qty) AS stat_qty
FROM datasets
GROUP BY ALL
