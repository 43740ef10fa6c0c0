WITH observations AS (SELECT freight_value AS x FROM shop_order_items)
SELECT * FROM ${thirty_bins}
ORDER BY bin
