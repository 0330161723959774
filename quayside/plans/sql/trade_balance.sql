WITH months AS (
    SELECT year, month, sum(coalesce(fob_usd, 0)) FILTER (flow = 'exp') AS exported,
           sum(coalesce(fob_usd, 0)) FILTER (flow = 'imp') AS imported
    FROM lines GROUP BY ALL
)
SELECT year, month, if(count(exported) OVER () = 0, 0, exported) AS exp_usd,
       if(count(imported) OVER () = 0, 0, imported) AS imp_usd, exp_usd - imp_usd AS balance_usd
FROM months
