WITH terms AS (
    SELECT filter_id, lower(regexp_replace(search_text, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')) AS term FROM saved_filters
)
SELECT filter_id, product_code, product_name, product_code || ' — ' || left(product_name, 60) AS label
FROM terms
JOIN (SELECT DISTINCT product_code, product_name FROM named_lines WHERE product_name IS NOT NULL)
  ON contains(lower(product_code), term) OR contains(lower(product_name), term)
WHERE length(term) >= 2
QUALIFY row_number() OVER (PARTITION BY filter_id ORDER BY product_code) <= 100
