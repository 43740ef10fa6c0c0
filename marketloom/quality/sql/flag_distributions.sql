SELECT flag, value::VARCHAR AS value, count(*) AS count
FROM (UNPIVOT (SELECT COLUMNS('_flag') FROM ${order_features}) ON * INTO NAME flag VALUE value)
GROUP BY 1, 2
