SELECT flow, year, named_lines.month, country_name, state_name, customs_code, customs_name, product_code,
       product_name, hs4_name, mode_name, net_kg, fob_usd, upper(flow) AS flow_tag, month_name
FROM named_lines JOIN month_names USING (month)
ORDER BY fob_usd DESC NULLS LAST, flow, year, month, country_name, state_name, customs_code, customs_name,
         product_code, product_name, hs4_name, mode_name, net_kg
LIMIT 500
