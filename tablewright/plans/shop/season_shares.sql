WITH complete_products AS (SELECT * FROM shop_products WHERE product_id IS NOT NULL AND title IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating) AND review_count IS NOT NULL AND discount IS NOT NULL AND NOT isnan(discount) AND brand IS NOT NULL AND season IS NOT NULL AND sales_code IS NOT NULL AND NOT isnan(sales_code) AND price IS NOT NULL AND NOT isnan(price))
SELECT season, count(*) AS n, count(*) / (SELECT count(*) FROM complete_products) AS share FROM complete_products GROUP BY season
