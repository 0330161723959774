WITH heaviest AS (
    SELECT customs_code, flow, product_code, round(sum(net_kg) / 1000) AS tonnes, sum(fob_usd) AS fob_usd
    FROM aged_lines WHERE age BETWEEN 0 AND 2
    GROUP BY customs_code, flow, product_code
    QUALIFY row_number() OVER (
        PARTITION BY customs_code, flow ORDER BY sum(net_kg) DESC NULLS LAST, product_code NULLS LAST
    ) <= 10
)
SELECT office_name AS customs_name, flow, coalesce(sum(tonnes), 0) AS tonnes,
       coalesce(sum(fob_usd), 0) AS fob_usd, count(DISTINCT product_code) AS n_products
FROM heaviest JOIN offices USING (customs_code)
GROUP BY ALL
