SELECT product_id, max(product_category_name_english) AS category
FROM ${translate_categories}
WHERE product_id IS NOT NULL
GROUP BY product_id
