WITH matches AS (
    SELECT * FROM filter_matches JOIN selected_flows USING (filter_id, flow) WHERE country_code IS NOT NULL
), ranks AS (
    SELECT filter_id, country_code,
           row_number() OVER (PARTITION BY filter_id ORDER BY coalesce(sum(fob_usd), 0) DESC, country_code) AS rank
    FROM matches GROUP BY filter_id, country_code
)
SELECT filter_id, rank, country_code, coalesce(country_name, country_code) AS country_name, flow,
       sum(fob_usd) AS fob_usd, count(*) AS n_records
FROM matches JOIN ranks USING (filter_id, country_code)
WHERE rank <= 15
GROUP BY ALL
