SELECT flow, year, month, product_code, unit_code, country_code, state_code, mode_code, customs_code,
       stat_qty, net_kg, fob_usd,
       if(flow = 'imp', freight_usd, NULL) AS freight_usd,
       if(flow = 'imp', insurance_usd, NULL) AS insurance_usd,
       if(flow = 'imp', fob_usd + freight_usd + insurance_usd, NULL) AS cif_usd,
       product_name, hs6_code, hs6_name, hs4_code, hs4_name, hs2_code, hs2_name,
       section_code, section_name, factor_code, factor_name, factor_group,
       country_name, country_iso3, bloc_name, state_name, region_name, mode_name, customs_name
FROM named_lines
