SELECT flow, year, lines.month, sum(fob_usd) AS fob_usd, sum(net_kg) AS net_kg, month_name,
       lower(month_name) || ' ' || year AS period_label, upper(flow) || ' ' || year AS series_label,
       if(flow = 'exp', 'Exportación', 'Importación') AS flow_label
FROM lines JOIN month_names USING (month)
GROUP BY ALL
