WITH months AS (
    SELECT flow, month, sum(fob_usd) FILTER (year = 2025) AS prev, sum(fob_usd) FILTER (year = 2026) AS curr
    FROM lines GROUP BY ALL
)
SELECT flow, 2025 AS prev_year, 2026 AS curr_year, string_agg(month_name, ', ' ORDER BY month) AS common_months,
       sum(prev) AS prev_usd, sum(curr) AS curr_usd, (curr_usd - prev_usd) / prev_usd * 100 AS growth_pct
FROM months JOIN month_names USING (month)
WHERE prev IS NOT NULL AND curr IS NOT NULL
GROUP BY flow
HAVING prev_usd <> 0
