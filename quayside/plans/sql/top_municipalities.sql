SELECT rank, municipality_code AS code, coalesce(municipality_name, municipality_code) AS name,
       state_code, state_name, flow, sum(fob_usd) AS fob_usd, sum(net_kg) AS net_kg
FROM named_municipal JOIN ranked_municipalities USING (municipality_code)
WHERE rank <= 15
GROUP BY ALL
