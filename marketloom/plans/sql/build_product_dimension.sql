SELECT * EXCLUDE (product_category_name_english),
       product_category_name_english AS product_category_name_translation
FROM ${translate_categories}
