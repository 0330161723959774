WITH months AS (
    SELECT filter_id, year, month, sum(coalesce(fob_usd, 0)) FILTER (flow = 'exp') AS exported,
           sum(coalesce(fob_usd, 0)) FILTER (flow = 'imp') AS imported
    FROM filter_matches GROUP BY ALL
)
SELECT filter_id, year, month,
       if(count(exported) OVER (PARTITION BY filter_id) = 0, 0, exported) AS exp_usd,
       if(count(imported) OVER (PARTITION BY filter_id) = 0, 0, imported) AS imp_usd,
       exp_usd - imp_usd AS balance_usd
FROM months
