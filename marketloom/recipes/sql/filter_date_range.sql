SELECT * FROM ${order_features}
WHERE order_purchase_timestamp::DATE BETWEEN DATE '2023-03-15' AND DATE '2024-02-29'
