SELECT year, grouping(bloc_name) = 0 AS by_bloc, grouping(region_name) = 0 AS by_region,
       grouping(mode_code) = 0 AS by_mode, bloc_name, region_name, mode_code,
       coalesce(sum(fob_usd) FILTER (flow = 'exp'), 0) AS exp_usd,
       coalesce(sum(fob_usd) FILTER (flow = 'imp'), 0) AS imp_usd, exp_usd - imp_usd AS balance_usd
FROM named_lines
GROUP BY year, CUBE (bloc_name, region_name, mode_code)
