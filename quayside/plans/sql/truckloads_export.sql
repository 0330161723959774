WITH loads AS (
    SELECT flow, product_code, product_name, round(sum(net_kg) / 1000) + 0 AS tonnes, sum(fob_usd) AS fob_usd,
           round(sum(net_kg) / 15000) + 0 AS trucks, count(*) AS n_records
    FROM named_lines GROUP BY ALL
)
SELECT row_number() OVER (
           ORDER BY trucks DESC NULLS LAST, fob_usd DESC NULLS LAST, product_code NULLS LAST, flow
       ) AS rank,
       *, upper(flow) AS flow_tag, coalesce(format('{:t.}', trucks::BIGINT), '—') AS trucks_text
FROM loads
QUALIFY rank <= 200
