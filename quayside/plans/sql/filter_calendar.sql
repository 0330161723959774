SELECT flow, year, month, product_code, country_code, state_code, mode_code, customs_code, net_kg, fob_usd
FROM lines
WHERE flow = 'exp' AND year IN (2025, 2026) AND month IN (1, 2, 3)
