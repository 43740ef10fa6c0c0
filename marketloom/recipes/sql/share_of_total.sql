SELECT seller_id, count(*) AS count, 100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM shop_order_items
GROUP BY 1
