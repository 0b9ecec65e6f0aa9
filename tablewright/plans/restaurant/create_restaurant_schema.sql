SELECT table_name, column_name, CAST(ordinal_position AS INTEGER) AS position,
  CASE WHEN table_name = 'staff' AND column_name = 'salary' THEN 'decimal(10,2)'
       WHEN data_type = 'BIGINT' THEN 'bigint' WHEN data_type = 'VARCHAR' THEN 'string'
       WHEN data_type = 'INTEGER' THEN 'int' WHEN data_type = 'DATE' THEN 'date'
       ELSE lower(replace(data_type, ' ', '')) END AS data_type,
  (table_name, column_name) IN (('staff','staff_id'),('staff','name'),('staff','tax_id'),('diners','diner_id'),('diners','name'),
     ('menu_products','product_id'),('menu_products','name'),('menu_products','price'),('restaurant_orders','order_id'),('menu_details','detail_id')) AS required
FROM information_schema.columns
WHERE table_name IN ('staff','diners','menu_products','menu_details','restaurant_orders')
