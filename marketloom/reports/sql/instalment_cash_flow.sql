WITH plans AS (
    SELECT year(purchased) * 12 + month(purchased) - 1 AS start,
           (payment_value * 100)::HUGEINT AS cents, greatest(payment_installments, 1) AS plan
    FROM shop_payments LEFT JOIN ${single_orders} o USING (order_id)
    WHERE payment_value IS NOT NULL
), runs AS (
    SELECT since, lead(since) OVER (ORDER BY since) - since AS months
    FROM (SELECT DISTINCT unnest([start, start + 1, start + plan]) AS since FROM plans)
    QUALIFY months IS NOT NULL
), booked AS (
    SELECT since, months, sum(if(since = start, cents, 0)) AS billed,
           coalesce(sum(cents // plan * months + if(since = start, cents % plan, 0)), 0) AS due
    FROM runs LEFT JOIN plans ON start <= since AND since < start + plan
    GROUP BY since, months
    UNION ALL
    SELECT start, NULL, sum(cents), sum(cents) FROM plans WHERE start IS NULL GROUP BY start
)
SELECT printf('%04d-%02d', since // 12, since % 12 + 1) AS month, months,
       (billed * 0.01)::DECIMAL(28, 2) AS billed, (due * 0.01)::DECIMAL(28, 2) AS due,
       (sum(b.billed - b.due) OVER (ORDER BY since) * 0.01)::DECIMAL(28, 2) AS outstanding
FROM booked b
ORDER BY since NULLS FIRST
