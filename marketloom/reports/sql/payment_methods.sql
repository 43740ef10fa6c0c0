SELECT *, if(share_pct > 3, format('{:.1f}%', round_even(share_pct * 10, 0) / 10), '') AS label
FROM (
    SELECT payment_type, count(*) AS count, sum(payment_value)::DOUBLE AS total_value,
           100 * count(*) / sum(count(*)) OVER () AS share_pct
    FROM shop_payments
    GROUP BY 1
)
ORDER BY total_value DESC NULLS LAST, payment_type NULLS FIRST
