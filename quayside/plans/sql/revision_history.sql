WITH releases AS (
    SELECT flow, year, released_at, row_number() OVER (PARTITION BY flow, year ORDER BY released_at) AS edition_no
    FROM (SELECT DISTINCT flow, year, released_at FROM revisions)
    UNION ALL
    SELECT DISTINCT flow, year, NULL::TIMESTAMP, 0 FROM lines
), totals AS (
    SELECT flow, year, 0 AS edition_no, month, count(*) AS n, sum(fob_usd) AS usd FROM lines GROUP BY ALL
    UNION ALL
    SELECT flow, year, edition_no, month, count(*), sum(fob_usd)
    FROM revisions JOIN releases USING (flow, year, released_at) GROUP BY ALL
)
SELECT flow, year, month::INT AS month, edition_no::INT AS edition_no,
       releases.released_at AS valid_from, successor.released_at AS valid_to,
       coalesce(this.n, 0) AS n_records, coalesce(this.usd, 0) AS fob_usd,
       if(edition_no > 0, coalesce(this.usd, 0) - coalesce(earlier.usd, 0), NULL) AS change_usd
FROM (SELECT *, unnest(range(1, 13)) AS month FROM releases) releases
LEFT JOIN totals this USING (flow, year, edition_no, month)
LEFT JOIN (SELECT * REPLACE (edition_no + 1 AS edition_no) FROM totals) earlier USING (flow, year, edition_no, month)
LEFT JOIN (SELECT * REPLACE (edition_no - 1 AS edition_no) FROM releases) successor USING (flow, year, edition_no)
WHERE this.n IS NOT NULL OR earlier.n IS NOT NULL
