SELECT year, country_code, mode_code, count(*) AS n_records, count(*) - count(cif) AS n_without_cif,
       coalesce(sum(fob), 0) AS fob_usd, coalesce(sum(cif), 0) AS cif_usd,
       coalesce(sum(cif), 0) - coalesce(sum(fob), 0) AS freight_insurance_usd
FROM (SELECT *, fob_usd AS fob, fob_usd + freight_usd + insurance_usd AS cif FROM lines WHERE flow = 'imp')
GROUP BY ALL
