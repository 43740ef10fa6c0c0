SELECT * EXCLUDE (total_value) FROM ${payment_methods}
