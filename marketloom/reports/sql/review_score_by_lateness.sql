SELECT ceil(date_diff('microsecond', promised, delivered) / 86400e6)::BIGINT AS days_late,
       count(*) AS reviews, avg(review_score) AS avg_score,
       avg(if(review_score <= 2, 100, 0)) AS low_score_pct
FROM (SELECT DISTINCT * FROM shop_reviews) r JOIN ${single_orders} o USING (order_id)
WHERE review_score BETWEEN 1 AND 5
GROUP BY 1
