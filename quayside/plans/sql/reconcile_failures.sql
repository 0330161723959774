SELECT volume_id, dataset, year, metric, status,
       format('{:,.0f}', official) AS official_text, format('{:,.0f}', computed) AS computed_text,
       if(status = 'MISMATCH', if(delta < 0, '-', '+') || format('{:,.0f}', abs(delta)), NULL) AS delta_text
FROM control_checks
WHERE NOT ok
