SELECT customs_code, flow, year,
       row_number() OVER (PARTITION BY customs_code, flow, year ORDER BY kg DESC NULLS LAST, product_code) AS rank,
       product_code, kg AS net_kg, round(kg / 15000) + 0 AS trucks
FROM (
    SELECT customs_code, flow, year, product_code, sum(net_kg) AS kg
    FROM lines WHERE customs_code IS NOT NULL AND product_code IS NOT NULL GROUP BY ALL
)
QUALIFY rank <= 10
