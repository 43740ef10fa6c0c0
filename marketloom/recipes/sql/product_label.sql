SELECT product_id,
       '***' || right(product_id, 4) || ' - ' || coalesce(product_category_name_english, 'None')
           AS product
FROM ${translate_categories}
