SELECT 'restaurant_orders' AS table_name, 'diner_id' AS column_name, x.order_id AS row_id, CAST(x.diner_id AS VARCHAR) AS value FROM restaurant_orders x WHERE x.diner_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM diners y WHERE y.diner_id = x.diner_id)
UNION ALL
SELECT 'restaurant_orders' AS table_name, 'staff_id' AS column_name, x.order_id AS row_id, CAST(x.staff_id AS VARCHAR) AS value FROM restaurant_orders x WHERE x.staff_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM staff y WHERE y.staff_id = x.staff_id)
UNION ALL
SELECT 'restaurant_orders' AS table_name, 'product_id' AS column_name, x.order_id AS row_id, CAST(x.product_id AS VARCHAR) AS value FROM restaurant_orders x WHERE x.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM menu_products y WHERE y.product_id = x.product_id)
UNION ALL
SELECT 'menu_details' AS table_name, 'product_id' AS column_name, x.detail_id AS row_id, CAST(x.product_id AS VARCHAR) AS value FROM menu_details x WHERE x.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM menu_products y WHERE y.product_id = x.product_id)
