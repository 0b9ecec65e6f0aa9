SELECT product_id, name, category FROM menu_products ORDER BY lower(strip_accents(category)) NULLS FIRST, lower(strip_accents(name)) NULLS FIRST
