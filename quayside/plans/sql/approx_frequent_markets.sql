SELECT flow, product_code, country_code, count(*) AS est_records,
       (sum(count(*)) OVER (PARTITION BY flow))::BIGINT AS flow_records
FROM lines
WHERE product_code IS NOT NULL AND country_code IS NOT NULL
GROUP BY flow, product_code, country_code
QUALIFY est_records * 1000 > flow_records
