SELECT product_id, name, price, category FROM menu_products WHERE lower(strip_accents(category)) = 'prato principal' ORDER BY product_id LIMIT 2 OFFSET 5
