WITH old_side AS (
    SELECT struct_pack(flow, year, month, product_code, unit_code, country_code, state_code,
                       mode_code, customs_code) AS record,
           count(*) AS old_records, sum(net_kg) AS old_kg, sum(fob_usd) AS old_usd
    FROM lines SEMI JOIN revisions USING (flow, year) GROUP BY ALL
), new_side AS (
    SELECT struct_pack(flow, year, month, product_code, unit_code, country_code, state_code,
                       mode_code, customs_code) AS record,
           count(*) AS new_records, sum(net_kg) AS new_kg, sum(fob_usd) AS new_usd
    FROM latest_editions GROUP BY ALL
)
SELECT unnest(record),
       CASE WHEN old_records IS NULL THEN 'ADDED' WHEN new_records IS NULL THEN 'REMOVED'
            ELSE 'CHANGED' END AS change_type,
       coalesce(old_records, 0) AS old_records, coalesce(new_records, 0) AS new_records,
       old_kg, new_kg, old_usd, new_usd
FROM old_side FULL JOIN new_side USING (record)
WHERE old_records IS DISTINCT FROM new_records
   OR old_kg IS DISTINCT FROM new_kg
   OR old_usd IS DISTINCT FROM new_usd
