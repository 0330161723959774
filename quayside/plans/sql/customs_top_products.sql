SELECT customs_code, office_name AS customs_name, flow, product_code, product_name,
       round(sum(net_kg) / 1000) + 0 AS tonnes, sum(fob_usd) AS fob_usd, count(*) AS n_records,
       row_number() OVER (
           PARTITION BY customs_code, flow ORDER BY sum(net_kg) DESC NULLS LAST, product_code NULLS LAST
       ) AS rank
FROM aged_lines JOIN offices USING (customs_code)
WHERE age BETWEEN 0 AND 11
GROUP BY customs_code, office_name, flow, product_code, product_name
QUALIFY rank <= 10
