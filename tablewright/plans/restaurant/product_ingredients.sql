SELECT p.product_id, p.name, p.description, d.detail_id, d.ingredients FROM menu_products p JOIN menu_details d ON d.product_id = p.product_id
