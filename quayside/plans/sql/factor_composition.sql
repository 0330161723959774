SELECT factor_name, fob_usd, fob_usd / nullif(sum(fob_usd) OVER (), 0) AS share
FROM (
    SELECT name AS factor_name, coalesce(sum(fob_usd), 0) AS fob_usd
    FROM ranked_members WHERE dimension = 'factor' AND rank <= 10 GROUP BY name
)
