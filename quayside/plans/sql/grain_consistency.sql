SELECT unnest(cell), coalesce(p.usd, 0) AS product_usd, coalesce(m.usd, 0) AS municipal_usd,
       municipal_usd - product_usd AS delta_usd,
       CASE WHEN m.usd IS NULL THEN 'PRODUCT_ONLY' WHEN p.usd IS NULL THEN 'MUNICIPAL_ONLY'
            ELSE 'MISMATCH' END AS status
FROM (
    SELECT struct_pack(flow, year, month, country_code, hs4_code) AS cell, coalesce(sum(fob_usd), 0) AS usd
    FROM named_lines GROUP BY ALL
) p FULL JOIN (
    SELECT struct_pack(flow, year, month, country_code, hs4_code) AS cell, coalesce(sum(fob_usd), 0) AS usd
    FROM municipal GROUP BY ALL
) m USING (cell)
WHERE coalesce(abs(m.usd - p.usd) / greatest(abs(p.usd), 1) >= 1e-9, true)
