SELECT * FROM ${order_features}
ORDER BY ALL NULLS LAST
LIMIT 5
