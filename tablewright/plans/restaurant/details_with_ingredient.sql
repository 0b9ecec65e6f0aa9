SELECT detail_id, product_id, ingredients FROM menu_details WHERE contains(lower(strip_accents(ingredients)), 'carne')
