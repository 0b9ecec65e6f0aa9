WITH complete_products AS (SELECT * FROM shop_products WHERE product_id IS NOT NULL AND title IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating) AND review_count IS NOT NULL AND discount IS NOT NULL AND NOT isnan(discount) AND brand IS NOT NULL AND season IS NOT NULL AND sales_code IS NOT NULL AND NOT isnan(sales_code) AND price IS NOT NULL AND NOT isnan(price)),
m AS (SELECT stddev_samp(rating) AS sd_rating, stddev_samp(review_count) AS sd_review_count, stddev_samp(discount) AS sd_discount, stddev_samp(price) AS sd_price, stddev_samp(sales_code) AS sd_sales_code, covar_samp(rating, review_count) AS cov_rating_review_count, covar_samp(rating, discount) AS cov_rating_discount, covar_samp(rating, price) AS cov_rating_price, covar_samp(rating, sales_code) AS cov_rating_sales_code, covar_samp(review_count, discount) AS cov_review_count_discount, covar_samp(review_count, price) AS cov_review_count_price, covar_samp(review_count, sales_code) AS cov_review_count_sales_code, covar_samp(discount, price) AS cov_discount_price, covar_samp(discount, sales_code) AS cov_discount_sales_code, covar_samp(price, sales_code) AS cov_price_sales_code FROM complete_products)
SELECT 'rating' AS a, 'rating' AS b, CAST(CASE WHEN sd_rating > 0 THEN 1.0 END AS DOUBLE) AS r FROM m
UNION ALL
SELECT 'rating' AS a, 'review_count' AS b, CAST(CASE WHEN sd_rating * sd_review_count <> 0 THEN cov_rating_review_count / (sd_rating * sd_review_count) END AS DOUBLE) AS r FROM m
UNION ALL
SELECT 'rating' AS a, 'discount' AS b, CAST(CASE WHEN sd_rating * sd_discount <> 0 THEN cov_rating_discount / (sd_rating * sd_discount) END AS DOUBLE) AS r FROM m
UNION ALL
SELECT 'rating' AS a, 'price' AS b, CAST(CASE WHEN sd_rating * sd_price <> 0 THEN cov_rating_price / (sd_rating * sd_price) END AS DOUBLE) AS r FROM m
UNION ALL
SELECT 'rating' AS a, 'sales_code' AS b, CAST(CASE WHEN sd_rating * sd_sales_code <> 0 THEN cov_rating_sales_code / (sd_rating * sd_sales_code) END AS DOUBLE) AS r FROM m
UNION ALL
SELECT 'review_count' AS a, 'rating' AS b, CAST(CASE WHEN sd_rating * sd_review_count <> 0 THEN cov_rating_review_count / (sd_rating * sd_review_count) END AS DOUBLE) AS r FROM m
UNION ALL
SELECT 'review_count' AS a, 'review_count' AS b, CAST(CASE WHEN sd_review_count > 0 THEN 1.0 END AS DOUBLE) AS r FROM m
UNION ALL
SELECT 'review_count' AS a, 'discount' AS b, CAST(CASE WHEN sd_review_count * sd_discount <> 0 THEN cov_review_count_discount / (sd_review_count * sd_discount) END AS DOUBLE) AS r FROM m
UNION ALL
SELECT 'review_count' AS a, 'price' AS b, CAST(CASE WHEN sd_review_count * sd_price <> 0 THEN cov_review_count_price / (sd_review_count * sd_price) END AS DOUBLE) AS r FROM m
UNION ALL
SELECT 'review_count' AS a, 'sales_code' AS b, CAST(CASE WHEN sd_review_count * sd_sales_code <> 0 THEN cov_review_count_sales_code / (sd_review_count * sd_sales_code) END AS DOUBLE) AS r FROM m
UNION ALL
SELECT 'discount' AS a, 'rating' AS b, CAST(CASE WHEN sd_rating * sd_discount <> 0 THEN cov_rating_discount / (sd_rating * sd_discount) END AS DOUBLE) AS r FROM m
UNION ALL
SELECT 'discount' AS a, 'review_count' AS b, CAST(CASE WHEN sd_review_count * sd_discount <> 0 THEN cov_review_count_discount / (sd_review_count * sd_discount) END AS DOUBLE) AS r FROM m
UNION ALL
SELECT 'discount' AS a, 'discount' AS b, CAST(CASE WHEN sd_discount > 0 THEN 1.0 END AS DOUBLE) AS r FROM m
UNION ALL
SELECT 'discount' AS a, 'price' AS b, CAST(CASE WHEN sd_discount * sd_price <> 0 THEN cov_discount_price / (sd_discount * sd_price) END AS DOUBLE) AS r FROM m
UNION ALL
SELECT 'discount' AS a, 'sales_code' AS b, CAST(CASE WHEN sd_discount * sd_sales_code <> 0 THEN cov_discount_sales_code / (sd_discount * sd_sales_code) END AS DOUBLE) AS r FROM m
UNION ALL
SELECT 'price' AS a, 'rating' AS b, CAST(CASE WHEN sd_rating * sd_price <> 0 THEN cov_rating_price / (sd_rating * sd_price) END AS DOUBLE) AS r FROM m
UNION ALL
SELECT 'price' AS a, 'review_count' AS b, CAST(CASE WHEN sd_review_count * sd_price <> 0 THEN cov_review_count_price / (sd_review_count * sd_price) END AS DOUBLE) AS r FROM m
UNION ALL
SELECT 'price' AS a, 'discount' AS b, CAST(CASE WHEN sd_discount * sd_price <> 0 THEN cov_discount_price / (sd_discount * sd_price) END AS DOUBLE) AS r FROM m
UNION ALL
SELECT 'price' AS a, 'price' AS b, CAST(CASE WHEN sd_price > 0 THEN 1.0 END AS DOUBLE) AS r FROM m
UNION ALL
SELECT 'price' AS a, 'sales_code' AS b, CAST(CASE WHEN sd_price * sd_sales_code <> 0 THEN cov_price_sales_code / (sd_price * sd_sales_code) END AS DOUBLE) AS r FROM m
UNION ALL
SELECT 'sales_code' AS a, 'rating' AS b, CAST(CASE WHEN sd_rating * sd_sales_code <> 0 THEN cov_rating_sales_code / (sd_rating * sd_sales_code) END AS DOUBLE) AS r FROM m
UNION ALL
SELECT 'sales_code' AS a, 'review_count' AS b, CAST(CASE WHEN sd_review_count * sd_sales_code <> 0 THEN cov_review_count_sales_code / (sd_review_count * sd_sales_code) END AS DOUBLE) AS r FROM m
UNION ALL
SELECT 'sales_code' AS a, 'discount' AS b, CAST(CASE WHEN sd_discount * sd_sales_code <> 0 THEN cov_discount_sales_code / (sd_discount * sd_sales_code) END AS DOUBLE) AS r FROM m
UNION ALL
SELECT 'sales_code' AS a, 'price' AS b, CAST(CASE WHEN sd_price * sd_sales_code <> 0 THEN cov_price_sales_code / (sd_price * sd_sales_code) END AS DOUBLE) AS r FROM m
UNION ALL
SELECT 'sales_code' AS a, 'sales_code' AS b, CAST(CASE WHEN sd_sales_code > 0 THEN 1.0 END AS DOUBLE) AS r FROM m
