SELECT filter_id, customs_code, office_name AS customs_name, flow, product_code, product_name,
       round(sum(net_kg) / 1000) + 0 AS tonnes, sum(fob_usd) AS fob_usd, count(*) AS n_records,
       row_number() OVER (
           PARTITION BY filter_id, customs_code, flow ORDER BY sum(net_kg) DESC NULLS LAST, product_code NULLS LAST
       ) AS rank
FROM saved_filters f
JOIN selected_flows USING (filter_id)
JOIN aged_lines USING (flow)
JOIN offices USING (customs_code)
WHERE age BETWEEN 0 AND 11
  AND list_contains(urfs, customs_code)
  AND if(len(f.countries) > 0, list_contains(f.countries, country_code), true)
  AND if(len(ufs) > 0, list_contains(ufs, state_code), true)
  AND if(len(sections) > 0, list_contains(sections, section_code), true)
  AND if(len(sh4) > 0, list_contains(sh4, hs4_code), true)
  AND if(len(vias) > 0, list_contains(vias, mode_code), true)
  AND if(len(fat_agreg) > 0, list_contains(fat_agreg, factor_code), true)
  AND if(len(ncms) > 0, list_contains(ncms, product_code), true)
GROUP BY filter_id, customs_code, office_name, flow, product_code, product_name
QUALIFY rank <= 10
