SELECT *, format('{:,}', count) AS display
FROM (
    SELECT unnest([1, 2, 3]) AS stage_order, unnest(['Placed', 'Approved', 'Delivered']) AS stage,
           unnest([placed_orders, approved_orders, delivered_orders]) AS count
    FROM ${conversion_funnel}
)
ORDER BY stage_order
