SELECT product_id, name, description, price, category FROM menu_products WHERE price BETWEEN 20.00 AND 30.00
