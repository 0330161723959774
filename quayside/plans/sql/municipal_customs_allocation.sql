WITH shares AS (
    SELECT flow, year, state_code, hs4_code, customs_code,
           sum(fob_usd) / sum(sum(fob_usd)) OVER (PARTITION BY flow, year, state_code, hs4_code) AS share
    FROM named_lines WHERE fob_usd > 0 AND customs_code IS NOT NULL
    GROUP BY flow, year, state_code, hs4_code, customs_code
)
SELECT flow, municipality_code, customs_code, sum(fob_usd * coalesce(share, 1)) AS fob_usd
FROM municipal LEFT JOIN shares USING (flow, year, state_code, hs4_code)
WHERE fob_usd > 0
GROUP BY ALL
