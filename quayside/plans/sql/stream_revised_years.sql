SELECT flow, year, month, released_at, count(*) AS n_records, sum(fob_usd) AS fob_usd, sum(net_kg) AS net_kg
FROM latest_editions
GROUP BY ALL
