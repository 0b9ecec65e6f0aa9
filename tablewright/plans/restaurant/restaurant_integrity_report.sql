SELECT 'primary_key' AS rule, table_name, column_name, CAST(NULL AS BIGINT) AS row_id, value FROM (
SELECT 'staff' AS table_name, 'staff_id' AS column_name, CAST(staff_id AS VARCHAR) AS value, count(*) AS n FROM staff GROUP BY staff_id HAVING staff_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'diners' AS table_name, 'diner_id' AS column_name, CAST(diner_id AS VARCHAR) AS value, count(*) AS n FROM diners GROUP BY diner_id HAVING diner_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'menu_products' AS table_name, 'product_id' AS column_name, CAST(product_id AS VARCHAR) AS value, count(*) AS n FROM menu_products GROUP BY product_id HAVING product_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'menu_details' AS table_name, 'detail_id' AS column_name, CAST(detail_id AS VARCHAR) AS value, count(*) AS n FROM menu_details GROUP BY detail_id HAVING detail_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'restaurant_orders' AS table_name, 'order_id' AS column_name, CAST(order_id AS VARCHAR) AS value, count(*) AS n FROM restaurant_orders GROUP BY order_id HAVING order_id IS NULL OR count(*) > 1
)
UNION ALL
SELECT 'not_null' AS rule, table_name, column_name, row_id, value FROM (
SELECT 'staff' AS table_name, 'name' AS column_name, staff_id AS row_id, CAST(name AS VARCHAR) AS value FROM staff WHERE name IS NULL
UNION ALL
SELECT 'staff' AS table_name, 'tax_id' AS column_name, staff_id AS row_id, CAST(tax_id AS VARCHAR) AS value FROM staff WHERE tax_id IS NULL
UNION ALL
SELECT 'diners' AS table_name, 'name' AS column_name, diner_id AS row_id, CAST(name AS VARCHAR) AS value FROM diners WHERE name IS NULL
UNION ALL
SELECT 'menu_products' AS table_name, 'name' AS column_name, product_id AS row_id, CAST(name AS VARCHAR) AS value FROM menu_products WHERE name IS NULL
UNION ALL
SELECT 'menu_products' AS table_name, 'price' AS column_name, product_id AS row_id, CAST(price AS VARCHAR) AS value FROM menu_products WHERE price IS NULL
)
UNION ALL
SELECT 'unique' AS rule, table_name, column_name, row_id, value FROM (
SELECT 'staff' AS table_name, 'tax_id' AS column_name, staff_id AS row_id, tax_id AS value FROM staff WHERE tax_id IS NOT NULL AND lower(strip_accents(tax_id)) IN (SELECT lower(strip_accents(tax_id)) FROM staff WHERE tax_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'staff' AS table_name, 'email' AS column_name, staff_id AS row_id, email AS value FROM staff WHERE email IS NOT NULL AND lower(strip_accents(email)) IN (SELECT lower(strip_accents(email)) FROM staff WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'diners' AS table_name, 'tax_id' AS column_name, diner_id AS row_id, tax_id AS value FROM diners WHERE tax_id IS NOT NULL AND lower(strip_accents(tax_id)) IN (SELECT lower(strip_accents(tax_id)) FROM diners WHERE tax_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'diners' AS table_name, 'email' AS column_name, diner_id AS row_id, email AS value FROM diners WHERE email IS NOT NULL AND lower(strip_accents(email)) IN (SELECT lower(strip_accents(email)) FROM diners WHERE email IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
)
UNION ALL
SELECT 'foreign_key' AS rule, table_name, column_name, row_id, value FROM (
SELECT 'restaurant_orders' AS table_name, 'diner_id' AS column_name, x.order_id AS row_id, CAST(x.diner_id AS VARCHAR) AS value FROM restaurant_orders x WHERE x.diner_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM diners y WHERE y.diner_id = x.diner_id)
UNION ALL
SELECT 'restaurant_orders' AS table_name, 'staff_id' AS column_name, x.order_id AS row_id, CAST(x.staff_id AS VARCHAR) AS value FROM restaurant_orders x WHERE x.staff_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM staff y WHERE y.staff_id = x.staff_id)
UNION ALL
SELECT 'restaurant_orders' AS table_name, 'product_id' AS column_name, x.order_id AS row_id, CAST(x.product_id AS VARCHAR) AS value FROM restaurant_orders x WHERE x.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM menu_products y WHERE y.product_id = x.product_id)
UNION ALL
SELECT 'menu_details' AS table_name, 'product_id' AS column_name, x.detail_id AS row_id, CAST(x.product_id AS VARCHAR) AS value FROM menu_details x WHERE x.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM menu_products y WHERE y.product_id = x.product_id)
)
UNION ALL
SELECT 'type_bounds' AS rule, table_name, column_name, row_id, value FROM (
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
)
