SELECT seller_id, max(seller_state) AS seller_state, max(seller_zip_code_prefix) AS prefix
FROM shop_sellers
WHERE seller_id IS NOT NULL
GROUP BY seller_id
