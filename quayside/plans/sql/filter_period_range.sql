SELECT flow, year, month, product_code, country_code, state_code, mode_code, customs_code, net_kg, fob_usd
FROM lines
WHERE year * 100 + month BETWEEN 202511 AND 202602
