WITH shop_orders AS (SELECT * EXCLUDE (bad_times) FROM ${ingest_order_files})
SELECT * FROM ${order_features}
