WITH dated AS (
    SELECT flow, product_code, year * 12 + month - 1 AS t, sum(fob_usd) AS usd FROM lines GROUP BY ALL
), calendar AS (
    SELECT flow, product_code, unnest(generate_series(first_t, last_t)) AS t
    FROM (SELECT flow, product_code, min(t) AS first_t FROM dated WHERE product_code IS NOT NULL GROUP BY ALL)
    JOIN (SELECT flow, max(t) AS last_t FROM dated GROUP BY ALL) USING (flow)
)
SELECT c.flow, c.product_code, (c.t // 12)::INT AS year, (c.t % 12 + 1)::INT AS month,
       coalesce(sum(usd) FILTER (d.t = c.t), 0) AS fob_usd,
       coalesce(sum(usd) FILTER (d.t // 12 = c.t // 12), 0) AS ytd_usd,
       coalesce(sum(usd), 0) AS trailing_usd
FROM calendar c
LEFT JOIN dated d ON d.flow = c.flow AND d.product_code = c.product_code AND d.t BETWEEN c.t - 11 AND c.t
GROUP BY c.flow, c.product_code, c.t
