SELECT *, fob_usd / sum(fob_usd) OVER (PARTITION BY year, state_code) AS state_share,
       sum(fob_usd) OVER (PARTITION BY year, hs4_code) / sum(fob_usd) OVER (PARTITION BY year) AS national_share,
       state_share / national_share AS specialization
FROM (
    SELECT year, state_code, hs4_code, sum(fob_usd) AS fob_usd
    FROM municipal
    WHERE flow = 'exp' AND fob_usd > 0 AND state_code IS NOT NULL AND hs4_code IS NOT NULL
    GROUP BY ALL
)
