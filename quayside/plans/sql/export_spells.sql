WITH active AS (
    SELECT product_code, country_code, year * 12 + month AS t, year * 100 + month AS period, sum(fob_usd) AS usd
    FROM lines
    WHERE flow = 'exp' AND fob_usd > 0 AND product_code IS NOT NULL AND country_code IS NOT NULL
    GROUP BY ALL
), starts AS (
    SELECT a.product_code, a.country_code, a.t, a.period AS first_period
    FROM active a ANTI JOIN active b
      ON a.product_code = b.product_code AND a.country_code = b.country_code AND b.t BETWEEN a.t - 12 AND a.t - 1
)
SELECT product_code, country_code, first_period, max(period) AS last_period, count(*) AS n_months,
       sum(usd) AS fob_usd, (SELECT max(t) FROM active) - max(t) < 12 AS is_open
FROM active ASOF JOIN starts USING (product_code, country_code, t)
GROUP BY product_code, country_code, first_period
