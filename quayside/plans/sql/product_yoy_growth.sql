WITH valued AS (
    SELECT * FROM lines WHERE fob_usd IS NOT NULL
), compared AS (
    SELECT flow, year, product_code, sum(prev) AS prev_usd, sum(curr) AS curr_usd
    FROM (
        SELECT flow, year, month, product_code, 0 AS prev, fob_usd AS curr FROM valued
        UNION ALL
        SELECT flow, year + 1, month, product_code, fob_usd, 0 FROM valued
    )
    SEMI JOIN (
        SELECT flow, year, month FROM valued INTERSECT SELECT flow, year + 1, month FROM valued
    ) USING (flow, year, month)
    GROUP BY ALL
)
SELECT *, (curr_usd - prev_usd) / nullif(prev_usd, 0) * 100 AS growth_pct,
       (curr_usd - prev_usd) / nullif(sum(prev_usd) OVER (PARTITION BY flow, year), 0) * 100 AS contribution_pct
FROM compared
