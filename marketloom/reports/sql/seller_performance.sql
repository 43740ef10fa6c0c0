SELECT '***' || right(i.seller_id, 4) AS seller_id, count(DISTINCT order_id) AS order_count,
       sum(price + freight_value)::DOUBLE AS total_revenue
FROM shop_order_items i JOIN shop_sellers USING (seller_id)
GROUP BY i.seller_id
ORDER BY 3 DESC NULLS LAST, i.seller_id
LIMIT 10
