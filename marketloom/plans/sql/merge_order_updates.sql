WITH merged AS ${merged_orders}
SELECT * FROM (WITH shop_orders AS (SELECT * FROM merged) SELECT * FROM ${order_features})
