SELECT '***' || right(seller_id, 4) AS seller, seller_state FROM shop_sellers
