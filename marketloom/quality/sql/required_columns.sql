SELECT name AS column_name, true AS present, value AS rows_without_value
FROM (UNPIVOT (SELECT count(*) - count(COLUMNS('_flag|_days')) FROM ${order_features}) ON *)
