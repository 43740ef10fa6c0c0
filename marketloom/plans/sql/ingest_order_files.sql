WITH picked AS (
    SELECT file_name, line_no, [
               fields[list_position(names, c)]
               FOR c IN ['order_id', 'customer_id', 'order_status', 'order_purchase_timestamp',
                         'order_approved_at', 'order_delivered_carrier_date',
                         'order_delivered_customer_date', 'order_estimated_delivery_date']
           ] AS written
    FROM ${classified_lines}
    WHERE outcome = 'accepted'
), present AS (
    SELECT *, [
               CASE WHEN v NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN') THEN v END
               FOR v IN written
           ] AS texts
    FROM picked
), parsed AS (
    SELECT *, [
               CASE WHEN regexp_full_match(v, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                     AND v[:4] <> '0000' THEN TRY_CAST(v AS TIMESTAMP) END
               FOR v IN texts[4:]
           ] AS times
    FROM present
)
SELECT file_name, line_no, texts[1] AS order_id, texts[2] AS customer_id, texts[3] AS order_status,
       times[1] AS order_purchase_timestamp, times[2] AS order_approved_at,
       times[3] AS order_delivered_carrier_date, times[4] AS order_delivered_customer_date,
       times[5] AS order_estimated_delivery_date,
       (list_count(texts[4:]) - list_count(times))::INT AS bad_times
FROM parsed
