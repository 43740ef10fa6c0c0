SELECT * FROM (
    SELECT strftime(order_purchase_timestamp, '%Y-%m') AS month,
           sum(price + freight_value)::DOUBLE AS total_revenue
    FROM shop_orders JOIN shop_order_items USING (order_id)
    GROUP BY 1
)
QUALIFY row_number() OVER (ORDER BY month DESC NULLS LAST) > 1 OR total_revenue <> 0
ORDER BY month NULLS FIRST
