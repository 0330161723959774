WITH editions AS (
    SELECT flow, year, released_at, count(*) AS n_records, sum(fob_usd) AS fob_usd,
           row_number() OVER (PARTITION BY flow, year ORDER BY released_at DESC NULLS LAST) = 1 AS stays
    FROM (SELECT flow, year, released_at, fob_usd FROM revisions UNION ALL SELECT flow, year, NULL, fob_usd FROM lines)
    GROUP BY flow, year, released_at
)
SELECT flow, year, released_at, n_records AS n_before, if(stays, n_records, 0) AS n_after,
       if(stays, fob_usd, NULL) AS fob_usd
FROM editions
