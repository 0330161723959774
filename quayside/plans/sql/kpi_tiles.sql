WITH totals AS (
    SELECT flow, count(year) AS n, coalesce(sum(fob_usd), 0) AS fob, coalesce(sum(net_kg), 0) AS kg,
           if(flow = 'imp', nullif(sum(fob_usd + freight_usd + insurance_usd), 0), NULL) AS cif
    FROM unnest(['exp', 'imp']) flows(flow) LEFT JOIN lines USING (flow)
    GROUP BY flow
), amounts AS (
    SELECT *, kg / 1000 AS t, sum(if(flow = 'exp', fob, -fob)) OVER () AS balance, sum(fob) OVER () AS turnover
    FROM totals
), texts AS (
    SELECT *, [translate(CASE WHEN abs(usd) >= 1e9 THEN format('{:,.1f} B US$', usd / 1e9)
                              WHEN abs(usd) >= 1e6 THEN format('{:,.1f} M US$', usd / 1e6)
                              WHEN abs(usd) >= 1e3 THEN format('{:,.1f} k US$', usd / 1e3)
                              ELSE format('{:,.0f} US$', usd) END, ',.', '.,')
               FOR usd IN [fob, cif, cif - fob, balance, turnover]] AS money
    FROM amounts
)
SELECT flow, if(flow = 'exp', 'Exportación', 'Importación') AS flow_label, money[1] AS fob_text,
       translate(CASE WHEN t >= 1e6 THEN format('{:,.1f} M t', t / 1e6)
                      WHEN t >= 1e3 THEN format('{:,.1f} k t', t / 1e3)
                      ELSE format('{:,.0f} t', t) END, ',.', '.,') AS weight_text,
       if(fob <> 0 AND kg <> 0, translate(format('{:,.2f} US$/kg', fob / kg), ',.', '.,'), '—') AS price_text,
       format('{:t.}', n) AS records_text, money[2] AS cif_text, money[3] AS freight_insurance_text,
       money[4] AS balance_text, if(balance >= 0, 'Superávit', 'Déficit') AS balance_label,
       money[5] AS turnover_text
FROM texts
