SELECT 'staff' AS table_name, 'name' AS column_name, staff_id AS row_id, CAST(name AS VARCHAR) AS value FROM staff WHERE name IS NULL
UNION ALL
SELECT 'staff' AS table_name, 'tax_id' AS column_name, staff_id AS row_id, CAST(tax_id AS VARCHAR) AS value FROM staff WHERE tax_id IS NULL
UNION ALL
SELECT 'diners' AS table_name, 'name' AS column_name, diner_id AS row_id, CAST(name AS VARCHAR) AS value FROM diners WHERE name IS NULL
UNION ALL
SELECT 'menu_products' AS table_name, 'name' AS column_name, product_id AS row_id, CAST(name AS VARCHAR) AS value FROM menu_products WHERE name IS NULL
UNION ALL
SELECT 'menu_products' AS table_name, 'price' AS column_name, product_id AS row_id, CAST(price AS VARCHAR) AS value FROM menu_products WHERE price IS NULL
