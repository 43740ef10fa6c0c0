SELECT order_id, product_id, seller_id, revenue, product_category_name_english, count(*) AS matches
FROM ${numbered_sales} i JOIN ${translate_categories} p USING (product_id)
GROUP BY sale, 1, 2, 3, 4, 5
