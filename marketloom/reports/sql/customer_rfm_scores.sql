WITH measures AS (
    SELECT customer_id,
           (max(max(purchased)::DATE) OVER () - max(purchased)::DATE)::INT AS recency_days,
           count(*) AS frequency, coalesce(sum(payment_value), 0)::DECIMAL(28, 2) AS monetary
    FROM ${single_orders} o LEFT JOIN ${payment_totals} p USING (order_id)
    WHERE customer_id IS NOT NULL AND purchased IS NOT NULL
    GROUP BY customer_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM measures
