WITH windows AS (
    SELECT n_months, flow,
           strftime(latest - to_months(n_months - 1), '%Y%m')::INT AS period_start,
           strftime(latest, '%Y%m')::INT AS period_end
    FROM (SELECT max(make_date(year, month, 1)) AS latest FROM lines WHERE flow = 'exp'),
         unnest([1, 3, 6, 12]) lengths(n_months), unnest(['exp', 'imp']) flows(flow)
    WHERE latest IS NOT NULL
)
SELECT windows.*, count(year) AS n_records, coalesce(sum(fob_usd), 0) AS fob_usd, coalesce(sum(net_kg), 0) AS net_kg
FROM windows
LEFT JOIN lines ON lines.flow = windows.flow AND year * 100 + month BETWEEN period_start AND period_end
GROUP BY ALL
