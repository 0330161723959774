SELECT customs_code, flow, coalesce(hs4_name, hs4_code) AS heading, office_name AS customs_name, fob_usd
FROM (SELECT customs_code, flow, hs4_code, hs4_name, sum(fob_usd) AS fob_usd FROM named_lines GROUP BY ALL)
LEFT JOIN offices USING (customs_code)
QUALIFY row_number() OVER (
    PARTITION BY customs_code, flow ORDER BY fob_usd DESC NULLS LAST, hs4_code NULLS LAST, hs4_name NULLS LAST
) = 1
