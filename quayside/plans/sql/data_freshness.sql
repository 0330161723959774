SELECT coalesce((SELECT strftime(timezone('UTC', max(polled_at)), '%d/%m/%Y %H:%M') FROM polls WHERE complete),
                'desconocida') AS updated_label,
       min(year) AS first_year, max(year) AS last_year, max(year * 100 + month) AS latest_period
FROM lines
WHERE flow = 'exp'
