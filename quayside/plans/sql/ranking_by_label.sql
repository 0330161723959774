WITH labelled AS (
    SELECT dimension, name AS label, fob_usd FROM ranked_members WHERE dimension = 'country' AND rank <= 15
    UNION ALL
    SELECT 'municipality', coalesce(municipality_name, municipality_code) || ' (' || state_code || ')', fob_usd
    FROM named_municipal JOIN ranked_municipalities USING (municipality_code)
    WHERE rank <= 15 AND state_code IS NOT NULL
)
SELECT dimension, label, coalesce(sum(fob_usd), 0) / 1e9 AS fob_billions,
       row_number() OVER (PARTITION BY dimension ORDER BY coalesce(sum(fob_usd), 0), label) AS sort_order
FROM labelled
GROUP BY dimension, label
