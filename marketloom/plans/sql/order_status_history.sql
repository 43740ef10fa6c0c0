WITH moments AS (
    SELECT * FROM ${valid_updates}
    QUALIFY row_number() OVER (PARTITION BY order_id, changed_at ORDER BY update_id DESC) = 1
), turns AS (
    SELECT * FROM moments
    WINDOW w AS (PARTITION BY order_id ORDER BY changed_at)
    QUALIFY action = 'delete'
         OR lag(action) OVER w IS DISTINCT FROM 'upsert'
         OR lag(order_status) OVER w IS DISTINCT FROM order_status
), periods AS (
    SELECT *, lead(changed_at) OVER (PARTITION BY order_id ORDER BY changed_at) AS valid_to
    FROM turns
)
SELECT order_id, (row_number() OVER (PARTITION BY order_id ORDER BY changed_at))::INT AS version,
       order_status, changed_at AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM periods
WHERE action = 'upsert'
