WITH best AS (
    SELECT customer_id,
           lpad(customer_zip_code_prefix, greatest(length(customer_zip_code_prefix), 5)::INT, '0')
               AS zip_prefix,
           strip_accents(lower(trim(customer_city, ' '))) AS own_city,
           upper(trim(customer_state, ' ')) AS own_state
    FROM shop_customers
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY customer_id
        ORDER BY list_count([customer_zip_code_prefix, customer_city, customer_state]) DESC,
                 customer_zip_code_prefix DESC, customer_city DESC, customer_state DESC
    ) = 1
)
SELECT customer_id, zip_prefix, coalesce(own_city, z.city) AS city,
       coalesce(own_state, z.state) AS state, lat, lng,
       coalesce(own_state <> z.state, false) AS state_conflict
FROM best LEFT JOIN ${zip_prefix_locations} z USING (zip_prefix)
