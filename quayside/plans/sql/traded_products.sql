SELECT DISTINCT product_code, product_name FROM named_lines WHERE product_name IS NOT NULL
