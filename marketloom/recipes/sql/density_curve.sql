WITH observations AS (SELECT freight_value AS x FROM shop_order_items)
SELECT * FROM ${gaussian_density}
ORDER BY point
