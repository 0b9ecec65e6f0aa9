SELECT 'staff' AS table_name, 'name' AS column_name, staff_id AS row_id, CAST(name AS VARCHAR) AS value FROM staff WHERE length(name) > 255
UNION ALL
SELECT 'staff' AS table_name, 'tax_id' AS column_name, staff_id AS row_id, CAST(tax_id AS VARCHAR) AS value FROM staff WHERE length(tax_id) > 14
UNION ALL
SELECT 'staff' AS table_name, 'address' AS column_name, staff_id AS row_id, CAST(address AS VARCHAR) AS value FROM staff WHERE length(address) > 255
UNION ALL
SELECT 'staff' AS table_name, 'phone' AS column_name, staff_id AS row_id, CAST(phone AS VARCHAR) AS value FROM staff WHERE length(phone) > 15
UNION ALL
SELECT 'staff' AS table_name, 'email' AS column_name, staff_id AS row_id, CAST(email AS VARCHAR) AS value FROM staff WHERE length(email) > 100
UNION ALL
SELECT 'staff' AS table_name, 'role' AS column_name, staff_id AS row_id, CAST(role AS VARCHAR) AS value FROM staff WHERE length(role) > 100
UNION ALL
SELECT 'diners' AS table_name, 'name' AS column_name, diner_id AS row_id, CAST(name AS VARCHAR) AS value FROM diners WHERE length(name) > 255
UNION ALL
SELECT 'diners' AS table_name, 'tax_id' AS column_name, diner_id AS row_id, CAST(tax_id AS VARCHAR) AS value FROM diners WHERE length(tax_id) > 14
UNION ALL
SELECT 'diners' AS table_name, 'address' AS column_name, diner_id AS row_id, CAST(address AS VARCHAR) AS value FROM diners WHERE length(address) > 255
UNION ALL
SELECT 'diners' AS table_name, 'phone' AS column_name, diner_id AS row_id, CAST(phone AS VARCHAR) AS value FROM diners WHERE length(phone) > 15
UNION ALL
SELECT 'diners' AS table_name, 'email' AS column_name, diner_id AS row_id, CAST(email AS VARCHAR) AS value FROM diners WHERE length(email) > 100
UNION ALL
SELECT 'menu_products' AS table_name, 'name' AS column_name, product_id AS row_id, CAST(name AS VARCHAR) AS value FROM menu_products WHERE length(name) > 255
UNION ALL
SELECT 'menu_products' AS table_name, 'category' AS column_name, product_id AS row_id, CAST(category AS VARCHAR) AS value FROM menu_products WHERE length(category) > 100
UNION ALL
SELECT 'menu_details' AS table_name, 'supplier' AS column_name, detail_id AS row_id, CAST(supplier AS VARCHAR) AS value FROM menu_details WHERE length(supplier) > 255
UNION ALL
SELECT 'restaurant_orders' AS table_name, 'status' AS column_name, order_id AS row_id, CAST(status AS VARCHAR) AS value FROM restaurant_orders WHERE length(status) > 50
UNION ALL
SELECT 'staff' AS table_name, 'salary' AS column_name, staff_id AS row_id, CAST(salary AS VARCHAR) AS value FROM staff WHERE abs(salary) >= 100000000
