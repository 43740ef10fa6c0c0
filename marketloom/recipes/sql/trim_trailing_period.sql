SELECT * FROM ${monthly_payment_revenue}
QUALIFY month < max(month) OVER () OR payment_value <> 0
ORDER BY month
