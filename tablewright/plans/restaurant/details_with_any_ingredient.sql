SELECT detail_id, product_id, ingredients, supplier FROM menu_details WHERE contains(lower(strip_accents(ingredients)), 'carne') OR contains(lower(strip_accents(ingredients)), 'frango')
