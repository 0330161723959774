SELECT volume_id, count(*) AS n_checks, count(*) FILTER (NOT ok) AS n_failed, bool_and(ok) AS all_ok
FROM control_checks
GROUP BY volume_id
