SELECT * FROM ${build_product_dimension}
