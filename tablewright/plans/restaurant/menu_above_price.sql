SELECT product_id, name, category FROM menu_products WHERE price > 30.00
