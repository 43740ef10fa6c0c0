SELECT seller_id, format('R$$ {:,.2f}', revenue) AS tile, format('R$$ {:,}', whole) AS axis
FROM (
    SELECT seller_id, sum(price + freight_value)::DOUBLE AS revenue,
           round_even(revenue, 0)::BIGINT AS whole
    FROM shop_order_items
    WHERE seller_id IS NOT NULL
    GROUP BY 1
)
