WITH partners AS (
    SELECT flow, year, product_code, country_code, sum(fob_usd) AS usd
    FROM lines WHERE fob_usd > 0 AND product_code IS NOT NULL AND country_code IS NOT NULL GROUP BY ALL
)
SELECT flow, year, product_code, sum(usd) AS fob_usd, count(*) AS n_countries,
       sum(usd * usd) / (fob_usd * fob_usd) AS hhi,
       first(country_code ORDER BY usd DESC, country_code) AS top_country,
       max(usd) / fob_usd AS top_share, list_sum(max(usd, 3)) / fob_usd AS top3_share
FROM partners
GROUP BY flow, year, product_code
