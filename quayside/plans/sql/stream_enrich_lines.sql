SELECT volume_id, flow, year, month, product_code, country_code, fob_usd,
       if(flow = 'imp', fob_usd + freight_usd + insurance_usd, NULL) AS cif_usd,
       product_name, hs4_code, section_code, country_name
FROM named_lines
