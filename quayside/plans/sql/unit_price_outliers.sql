SELECT flow, year, month, product_code, country_code, customs_code, net_kg, fob_usd, price, median_price
FROM (
    SELECT *, fob_usd / net_kg AS price, count(*) OVER same_product AS n,
           quantile_disc(fob_usd / net_kg, 0.5) OVER same_product AS median_price
    FROM lines
    WHERE product_code IS NOT NULL AND fob_usd > 0 AND net_kg > 0
    WINDOW same_product AS (PARTITION BY flow, product_code)
)
WHERE n >= 10 AND price / median_price NOT BETWEEN 0.1 AND 10
