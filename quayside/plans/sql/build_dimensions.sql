SELECT 'product' AS dimension, product_code AS code, product_name AS name, hs6_code AS parent FROM product
UNION ALL SELECT 'hs', hs6_code, hs6_name, hs4_code FROM hs
UNION ALL SELECT 'municipality', municipality_code, municipality_name, home_state_code FROM municipality
UNION ALL SELECT 'country', country_code, country_name, bloc_name FROM country
UNION ALL SELECT list_name, entry_code, entry_name, entry_group FROM entries
