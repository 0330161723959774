WITH valued AS (
    SELECT * FROM filter_matches JOIN selected_flows USING (filter_id, flow) WHERE fob_usd IS NOT NULL
), years AS (
    SELECT filter_id, flow, min(year) AS prev_year, max(year) AS curr_year
    FROM valued GROUP BY ALL HAVING count(DISTINCT year) = 2
), months AS (
    SELECT years.*, month, sum(fob_usd) FILTER (year = prev_year) AS prev,
           sum(fob_usd) FILTER (year = curr_year) AS curr
    FROM years JOIN valued USING (filter_id, flow) GROUP BY ALL HAVING count(DISTINCT year) = 2
)
SELECT filter_id, flow, prev_year, curr_year, count(*) AS n_months, sum(prev) AS prev_usd,
       sum(curr) AS curr_usd, (curr_usd - prev_usd) / prev_usd * 100 AS growth_pct
FROM months
GROUP BY filter_id, flow, prev_year, curr_year
HAVING prev_usd <> 0
