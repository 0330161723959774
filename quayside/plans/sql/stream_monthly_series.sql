SELECT flow, year, month, country_code, count(*) AS n_records, sum(fob_usd) AS fob_usd, sum(net_kg) AS net_kg
FROM lines
GROUP BY ALL
