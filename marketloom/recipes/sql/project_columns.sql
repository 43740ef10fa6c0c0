SELECT order_purchase_timestamp AS purchased_at, payment_value FROM ${orders_transformed}
