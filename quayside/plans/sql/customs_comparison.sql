SELECT customs_code, office_name AS customs_name, flow,
       sum(fob_usd) AS fob_usd, sum(net_kg) AS net_kg, count(*) AS n_records
FROM lines LEFT JOIN offices USING (customs_code)
GROUP BY ALL
