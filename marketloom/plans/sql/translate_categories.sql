SELECT p.*, c.product_category_name_english
FROM shop_products p
LEFT JOIN shop_categories c ON p.product_category_name IS NOT DISTINCT FROM c.product_category_name
