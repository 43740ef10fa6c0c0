SELECT round(10000 * count(*) FILTER (order_count > 1) / nullif(count(*), 0)) / 100
           AS repeat_purchase_rate_pct
FROM ${orders_per_customer}
