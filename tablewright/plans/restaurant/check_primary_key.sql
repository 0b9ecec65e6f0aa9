SELECT 'staff' AS table_name, 'staff_id' AS column_name, CAST(staff_id AS VARCHAR) AS value, count(*) AS n FROM staff GROUP BY staff_id HAVING staff_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'diners' AS table_name, 'diner_id' AS column_name, CAST(diner_id AS VARCHAR) AS value, count(*) AS n FROM diners GROUP BY diner_id HAVING diner_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'menu_products' AS table_name, 'product_id' AS column_name, CAST(product_id AS VARCHAR) AS value, count(*) AS n FROM menu_products GROUP BY product_id HAVING product_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'menu_details' AS table_name, 'detail_id' AS column_name, CAST(detail_id AS VARCHAR) AS value, count(*) AS n FROM menu_details GROUP BY detail_id HAVING detail_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'restaurant_orders' AS table_name, 'order_id' AS column_name, CAST(order_id AS VARCHAR) AS value, count(*) AS n FROM restaurant_orders GROUP BY order_id HAVING order_id IS NULL OR count(*) > 1
