WITH monthly AS (
    SELECT flow, year, month, product_code, sum(fob_usd) AS usd, sum(net_kg) AS kg
    FROM lines WHERE fob_usd > 0 AND net_kg > 0 GROUP BY ALL
)
SELECT flow, curr.year, month, count(*) AS n_products, sum(prev.usd) AS prev_usd, sum(curr.usd) AS curr_usd,
       curr_usd / sum(curr.kg * prev.usd / prev.kg) AS price_index,
       sum(curr.kg * prev.usd / prev.kg) / prev_usd AS volume_index
FROM monthly curr JOIN monthly prev USING (flow, month, product_code)
WHERE prev.year = curr.year - 1
GROUP BY flow, curr.year, month
