WITH priced AS (
    SELECT *, (price * 100)::DOUBLE AS cents FROM shop_order_items
), typical AS (
    SELECT product_id, median(cents) AS usual FROM priced WHERE cents > 0 GROUP BY product_id
)
SELECT order_id, order_item_id, product_id, price, usual / 100 AS usual_price,
       CASE WHEN cents <= 0 THEN 'not_positive'
            WHEN cents >= usual * 10 THEN 'too_high'
            WHEN cents * 10 <= usual THEN 'too_low' END AS reason
FROM priced LEFT JOIN typical USING (product_id)
WHERE reason IS NOT NULL
