-- Merges each year's editions one at a time.
WITH RECURSIVE incoming AS (
    SELECT flow, year, dense_rank() OVER (PARTITION BY flow, year ORDER BY released_at) AS step, product_code,
           count(*) AS n_records, sum(net_kg) AS net_kg, sum(fob_usd) AS fob_usd, released_at
    FROM revisions GROUP BY flow, year, released_at, product_code
), merged AS (
    SELECT flow, year, 0::BIGINT AS step, product_code, count(*) AS n_records,
           sum(net_kg) AS net_kg, sum(fob_usd) AS fob_usd, NULL::TIMESTAMP AS changed_at
    FROM lines GROUP BY ALL
    UNION ALL
    SELECT i.* EXCLUDE (released_at),
           if(m.n_records = i.n_records AND m.net_kg IS NOT DISTINCT FROM i.net_kg
              AND m.fob_usd IS NOT DISTINCT FROM i.fob_usd, m.changed_at, i.released_at)
    FROM incoming i
    LEFT JOIN merged m ON m.flow = i.flow AND m.year = i.year AND m.product_code IS NOT DISTINCT FROM i.product_code
    WHERE i.step = (SELECT max(step) + 1 FROM merged)
)
SELECT * EXCLUDE (step) FROM merged QUALIFY step = max(step) OVER (PARTITION BY flow, year)
