SELECT review_score, count(*) AS reviews, count(review_comment_message) AS with_message
FROM shop_reviews
GROUP BY 1
