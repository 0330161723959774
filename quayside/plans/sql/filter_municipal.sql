WITH matches AS (
    SELECT filter_id, municipal.*
    FROM saved_filters f JOIN municipal
      ON CASE WHEN ym_start IS NOT NULL AND ym_end IS NOT NULL
              THEN year * 100 + month BETWEEN ym_start AND ym_end
              ELSE if(len(year_list) > 0, list_contains(year_list, year), true)
               AND if(len(month_list) > 0, list_contains(month_list, month), true) END
     AND if(len(f.countries) > 0, list_contains(f.countries, country_code), true)
     AND if(len(ufs) > 0, list_contains(ufs, state_code), true)
)
SELECT filter_id, flow, count(year) AS n_records,
       coalesce(sum(fob_usd), 0) AS fob_usd, coalesce(sum(net_kg), 0) AS net_kg,
       concat_ws(',', if(len(sections) > 0, 'sections', NULL), if(len(sh4) > 0, 'sh4', NULL),
                 if(len(vias) > 0, 'vias', NULL), if(len(fat_agreg) > 0, 'fat_agreg', NULL),
                 if(len(urfs) > 0, 'urfs', NULL), if(len(ncms) > 0, 'ncms', NULL)) AS ignored_lists
FROM selected_flows JOIN saved_filters USING (filter_id) LEFT JOIN matches USING (filter_id, flow)
GROUP BY ALL
