SELECT flow, year, month, released_at, count(*) AS n_records, sum(net_kg) AS net_kg, sum(fob_usd) AS fob_usd
FROM (
    SELECT * FROM latest_editions
    UNION ALL BY NAME
    SELECT * FROM lines ANTI JOIN revisions USING (flow, year)
)
GROUP BY ALL
