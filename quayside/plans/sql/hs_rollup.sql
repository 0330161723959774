SELECT flow, year, depth, if(depth >= 1, section_code, NULL) AS section_code,
       if(depth >= 2, hs2_code, NULL) AS hs2_code, if(depth >= 3, hs4_code, NULL) AS hs4_code,
       if(depth >= 4, hs6_code, NULL) AS hs6_code,
       count(*) AS n_records, sum(fob_usd) AS fob_usd, sum(net_kg) AS net_kg
FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS depth FROM named_lines)
GROUP BY ALL
