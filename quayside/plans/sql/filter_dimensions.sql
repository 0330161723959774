SELECT flow, year, month, product_code, country_code, state_code, mode_code, customs_code, net_kg, fob_usd,
       factor_code, hs4_code, section_code
FROM named_lines
WHERE country_code IN ('123', '219', '236', '830', '999')
  AND state_code IN ('ZL', 'KU', 'QL', 'QU', 'NA')
  AND mode_code IN ('01', '04', '07')
  AND customs_code IN ('1275435', '0244849', '0363126', '1244103')
  AND product_code IN ('07031327', '14011327', '60151327', '65091327', '87091327', '99999999')
  AND factor_code IN ('01', '02', '08', '11')
  AND hs4_code IN ('0703', '1401', '6015', '7707', '8709', '9999')
  AND section_code IN ('II', 'III', 'XVI', 'XVII', 'XIX')
