WITH totals AS (
    SELECT flow, product_code, sum(fob_usd) AS usd, sum(net_kg) AS kg, kg / 1000 AS t, count(*) AS n
    FROM lines GROUP BY flow, product_code
)
SELECT flow, product_code,
       coalesce(translate(CASE WHEN abs(usd) >= 1e9 THEN format('{:,.1f} B US$', usd / 1e9)
                               WHEN abs(usd) >= 1e6 THEN format('{:,.1f} M US$', usd / 1e6)
                               WHEN abs(usd) >= 1e3 THEN format('{:,.1f} k US$', usd / 1e3)
                               ELSE format('{:,.0f} US$', usd) END, ',.', '.,'), '—') AS fob_text,
       coalesce(translate(CASE WHEN t >= 1e6 THEN format('{:,.1f} M t', t / 1e6)
                               WHEN t >= 1e3 THEN format('{:,.1f} k t', t / 1e3)
                               ELSE format('{:,.0f} t', t) END, ',.', '.,'), '—') AS weight_text,
       if(usd <> 0 AND kg <> 0, translate(format('{:,.2f} US$/kg', usd / kg), ',.', '.,'), '—') AS price_text,
       format('{:t.}', n) AS records_text
FROM totals
