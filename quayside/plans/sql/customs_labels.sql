SELECT customs_code,
       office_name || if(count(*) OVER (PARTITION BY office_name) > 1,
                         ' (' || right(customs_code, 4) || ')', '') AS label
FROM offices
